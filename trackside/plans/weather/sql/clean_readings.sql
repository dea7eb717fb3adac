SELECT DISTINCT reading_id, latitude, longitude, obs_day, received_at,
       date_trunc('month', obs_day)::DATE AS month_start,
       CASE WHEN NOT isnan(COLUMNS('_(mean|max|min|sum|duration)$'))
            THEN COLUMNS('_(mean|max|min|sum|duration)$') END
FROM weather_daily
