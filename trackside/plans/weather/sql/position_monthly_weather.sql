-- uses: current_readings
SELECT latitude, longitude, month_start, count(*) AS n_days,
       avg(temperature_2m_mean) AS temperature_2m_mean,
       max(temperature_2m_max) AS temperature_2m_max,
       min(temperature_2m_min) AS temperature_2m_min,
       coalesce(sum(COLUMNS('_sum$')), 0), max(COLUMNS('^wind_')),
       avg(daylight_duration) AS daylight_duration
FROM current_readings
GROUP BY latitude, longitude, month_start
