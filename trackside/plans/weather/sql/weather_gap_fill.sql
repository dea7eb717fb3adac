-- uses: current_readings
WITH calendar AS (
    SELECT latitude, longitude,
           unnest(generate_series(min(obs_day), max(obs_day), INTERVAL 1 DAY))::DATE AS obs_day
    FROM current_readings
    GROUP BY latitude, longitude
), known AS (
    SELECT latitude, longitude, obs_day, temperature_2m_mean AS degrees
    FROM current_readings
    WHERE temperature_2m_mean IS NOT NULL
)
SELECT c.*,
       CASE WHEN a.obs_day = b.obs_day THEN a.degrees
            WHEN b.obs_day - a.obs_day <= 4
            THEN a.degrees
                 + (b.degrees - a.degrees) * (c.obs_day - a.obs_day) / (b.obs_day - a.obs_day)
       END AS temperature_2m_mean,
       CASE WHEN a.obs_day = b.obs_day THEN 'observed'
            WHEN b.obs_day - a.obs_day <= 4 THEN 'interpolated'
            ELSE 'missing' END AS fill_state
FROM calendar c
ASOF LEFT JOIN known a
    ON c.latitude = a.latitude AND c.longitude = a.longitude AND c.obs_day >= a.obs_day
ASOF LEFT JOIN known b
    ON c.latitude = b.latitude AND c.longitude = b.longitude AND c.obs_day <= b.obs_day
