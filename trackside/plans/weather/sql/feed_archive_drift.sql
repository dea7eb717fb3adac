-- uses: current_readings, current_days
WITH feed AS (
    UNPIVOT current_readings ON COLUMNS('_(mean|max|min|sum|duration)$')
    INTO NAME measure_name VALUE provisional
), archive AS (
    UNPIVOT current_days ON COLUMNS('_(mean|max|min|sum|duration)$')
    INTO NAME measure_name VALUE settled
)
SELECT month_start, measure_name, count(*) AS n_days, avg(provisional - settled) AS bias,
       avg(abs(provisional - settled)) AS mean_error, max(abs(provisional - settled)) AS worst_error
FROM feed JOIN archive USING (latitude, longitude, month_start, obs_day, measure_name)
GROUP BY month_start, measure_name
