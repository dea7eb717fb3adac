-- uses: weather_monthly
SELECT gare_depart, month_start, count(*) AS n_weather,
       avg(COLUMNS('_(mean|max|min|sum|duration)$'))
FROM weather_monthly
GROUP BY gare_depart, month_start
