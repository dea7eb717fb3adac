-- uses: check_weather_responses
SELECT response_id, epoch_ms((instant + utc_offset_s) * 1000) AS local_time, latitude, longitude,
       CASE WHEN NOT isnan(COLUMNS('_(mean|max|min|sum|duration)$'))
            THEN COLUMNS('_(mean|max|min|sum|duration)$') END
FROM (
    SELECT response_id, latitude, longitude, utc_offset_s,
           unnest(range(time_start, time_end, interval_s)) AS instant,
           unnest(COLUMNS('_(mean|max|min|sum|duration)$'))
    FROM (SELECT DISTINCT ON (response_id) * FROM weather_packed)
    WHERE response_id IN (SELECT response_id FROM check_weather_responses WHERE verdict = 'ok')
)
