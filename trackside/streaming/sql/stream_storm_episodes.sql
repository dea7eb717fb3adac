-- uses: clean_readings
WITH gale_days AS (
    SELECT latitude, longitude, obs_day, max(wind_gusts_10m_max) AS gust,
           obs_day - lag(obs_day) OVER (PARTITION BY latitude, longitude ORDER BY obs_day) AS pause
    FROM clean_readings
    WHERE wind_gusts_10m_max >= 70
    GROUP BY latitude, longitude, obs_day
), numbered AS (
    SELECT *, count(*) FILTER (pause > 2) OVER (PARTITION BY latitude, longitude ORDER BY obs_day)
               AS episode
    FROM gale_days
)
SELECT latitude, longitude, min(obs_day) AS first_day, max(obs_day) AS last_day,
       count(*) AS n_gale_days, max(gust) AS peak_gust
FROM numbered
GROUP BY latitude, longitude, episode
