-- uses: record_versions, current_records
SELECT gare_depart, month_start, count(*) AS n_routes,
       count(*) FILTER (n_versions > 1) AS n_corrected,
       coalesce(sum(trains_planned), 0)::BIGINT AS trains_planned,
       coalesce(sum(late_arrivals), 0)::BIGINT AS late_arrivals
FROM current_records
NATURAL JOIN (
    SELECT service, gare_depart, gare_arrivee, month_start, count(*) AS n_versions
    FROM record_versions
    GROUP BY ALL
)
GROUP BY gare_depart, month_start
