-- uses: unpack_weather_responses
SELECT *, local_time::DATE AS obs_day, date_trunc('month', local_time)::DATE AS month_start
FROM unpack_weather_responses
QUALIFY response_id = max(response_id) OVER (PARTITION BY latitude, longitude, local_time)
