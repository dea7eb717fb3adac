-- uses: current_readings
SELECT latitude, longitude, today.obs_day, count(*) AS n_days,
       coalesce(sum(past.precipitation_sum), 0) AS precipitation_7d,
       max(past.wind_gusts_10m_max) AS gust_7d, min(past.temperature_2m_min) AS coldest_7d
FROM current_readings today JOIN current_readings past USING (latitude, longitude)
WHERE today.obs_day - past.obs_day BETWEEN 0 AND 6
GROUP BY latitude, longitude, today.obs_day
