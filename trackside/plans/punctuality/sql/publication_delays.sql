-- uses: punctuality_revision_history
SELECT service, month_start, count(*) FILTER (version_no = 1) AS n_routes,
       count(*) FILTER (version_no = 2) AS n_corrected,
       avg(age) FILTER (version_no = 1) AS mean_days_to_publish,
       max(age) FILTER (version_no = 1) AS days_to_complete, max(age) AS days_to_final
FROM (
    SELECT *, (valid_from::DATE - last_day(month_start))::INT AS age
    FROM punctuality_revision_history
)
GROUP BY service, month_start
