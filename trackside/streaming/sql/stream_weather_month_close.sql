-- uses: clean_readings
WITH checked AS (
    SELECT *, received_at >= month_start + INTERVAL 1 MONTH + INTERVAL 10 DAY AS is_late
    FROM clean_readings
), months AS (
    SELECT latitude, longitude, month_start, count(*) FILTER (is_late) AS n_late
    FROM checked
    GROUP BY ALL
), supplied AS (
    SELECT *
    FROM checked
    WHERE NOT is_late
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY latitude, longitude, obs_day)
)
SELECT latitude, longitude, month_start, count(obs_day) AS n_days, n_late,
       avg(temperature_2m_mean) AS temperature_2m_mean,
       max(temperature_2m_max) AS temperature_2m_max,
       min(temperature_2m_min) AS temperature_2m_min,
       coalesce(sum(COLUMNS('_sum$')), 0), max(COLUMNS('^wind_')),
       avg(daylight_duration) AS daylight_duration
FROM months LEFT JOIN supplied USING (latitude, longitude, month_start)
GROUP BY latitude, longitude, month_start, n_late
