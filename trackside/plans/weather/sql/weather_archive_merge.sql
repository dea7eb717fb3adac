-- uses: current_days, current_readings
SELECT latitude, longitude, obs_day, 'archive' AS origin, response_id AS origin_id,
       COLUMNS('_(mean|max|min|sum|duration)$')
FROM current_days
UNION ALL
SELECT latitude, longitude, obs_day, 'feed', reading_id, COLUMNS('_(mean|max|min|sum|duration)$')
FROM current_readings ANTI JOIN current_days USING (latitude, longitude, obs_day)
