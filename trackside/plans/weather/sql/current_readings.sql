-- uses: clean_readings
SELECT *
FROM clean_readings
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY latitude, longitude, obs_day)
