-- uses: current_days
WITH hot AS (
    SELECT *,
           obs_day - lag(obs_day) OVER (PARTITION BY latitude, longitude ORDER BY obs_day) AS pause
    FROM current_days
    WHERE temperature_2m_max >= 30
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1) OVER (PARTITION BY latitude, longitude ORDER BY obs_day)
               AS run
    FROM hot
)
SELECT latitude, longitude, min(obs_day) AS first_day, max(obs_day) AS last_day, count(*) AS n_days,
       max(temperature_2m_max) AS peak_temperature
FROM numbered
GROUP BY latitude, longitude, run
HAVING count(*) >= 3
