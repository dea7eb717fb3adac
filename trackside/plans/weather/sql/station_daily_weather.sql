-- uses: stations_clean, current_readings, punctuality_date_range
SELECT gare_depart, latitude, longitude, obs_day, COLUMNS('_(mean|max|min|sum|duration)$')
FROM stations_clean JOIN current_readings USING (latitude, longitude)
WHERE obs_day >= (SELECT start_date::DATE FROM punctuality_date_range)
  AND obs_day <= (SELECT end_date::DATE FROM punctuality_date_range)
