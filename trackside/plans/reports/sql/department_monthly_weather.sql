-- uses: info_geo, position_months
SELECT code_departement, month_start, count(*) AS n_points,
       avg(temperature_2m_mean) AS temperature_2m_mean,
       max(temperature_2m_max) AS temperature_2m_max,
       min(temperature_2m_min) AS temperature_2m_min, avg(precipitation_sum) AS precipitation_sum,
       avg(snowfall_sum) AS snowfall_sum, max(wind_gusts_10m_max) AS wind_gusts_10m_max
FROM (SELECT DISTINCT code_departement, latitude, longitude FROM info_geo)
JOIN position_months USING (latitude, longitude)
GROUP BY code_departement, month_start
