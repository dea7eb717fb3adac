-- uses: current_steps
SELECT latitude, longitude, avg(temperature_2m_mean) AS temperature,
       avg(precipitation_sum) AS precipitation, avg(snowfall_sum) AS snowfall,
       avg(wind_gusts_10m_max) AS gust
FROM current_steps
GROUP BY latitude, longitude
HAVING temperature + precipitation + snowfall + gust IS NOT NULL
