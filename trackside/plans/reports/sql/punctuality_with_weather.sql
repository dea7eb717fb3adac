-- uses: dated_records, label_weather
SELECT DISTINCT record_id, service, gare_depart, month_start,
       trains_planned, trains_cancelled, late_arrivals, coalesce(n_weather, 0) AS n_weather,
       label_weather.* EXCLUDE (gare_depart, month_start, n_weather)
FROM dated_records LEFT JOIN label_weather USING (gare_depart, month_start)
