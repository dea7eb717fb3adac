-- uses: label_weather
SELECT *, temperature - temperature_normal AS temperature_anomaly,
       if(precipitation_normal > 0.001, precipitation / precipitation_normal, NULL)
           AS precipitation_ratio
FROM (
    SELECT gare_depart, month_start, temperature_2m_mean AS temperature,
           precipitation_sum AS precipitation,
           avg(temperature_2m_mean) OVER season AS temperature_normal,
           avg(precipitation_sum) OVER season AS precipitation_normal
    FROM label_weather
    WINDOW season AS (PARTITION BY gare_depart, month(month_start))
)
