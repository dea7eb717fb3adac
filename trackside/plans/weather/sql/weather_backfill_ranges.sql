-- uses: stations_clean, punctuality_date_range, current_days
WITH wanted AS (
    SELECT *, unnest((
        SELECT generate_series(start_date::DATE, end_date::DATE, INTERVAL 1 DAY)
        FROM punctuality_date_range
    ))::DATE AS obs_day
    FROM stations_clean
), uncovered AS (
    SELECT *, obs_day - (row_number() OVER (
        PARTITION BY gare_depart, latitude, longitude ORDER BY obs_day
    ))::INT AS run
    FROM wanted ANTI JOIN current_days USING (latitude, longitude, obs_day)
)
SELECT gare_depart, latitude, longitude, min(obs_day) AS first_day, max(obs_day) AS last_day,
       count(*) AS n_days
FROM uncovered
GROUP BY gare_depart, latitude, longitude, run
