-- uses: current_days
SELECT latitude, longitude, month_start, count(*) AS n_days,
       count(*) FILTER (temperature_2m_min < 0) AS frost_days,
       count(*) FILTER (temperature_2m_max >= 30) AS hot_days,
       count(*) FILTER (precipitation_sum >= 10) AS wet_days,
       count(*) FILTER (snowfall_sum > 0) AS snow_days,
       count(*) FILTER (wind_gusts_10m_max >= 70) AS gale_days,
       first(obs_day ORDER BY wind_gusts_10m_max DESC, obs_day)
           FILTER (wind_gusts_10m_max IS NOT NULL) AS windiest_day
FROM current_days
GROUP BY latitude, longitude, month_start
