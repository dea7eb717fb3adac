-- uses: operated_records, label_areas
WITH placed AS (
    SELECT month_start, ran, late_arrivals, coalesce(code_region, 'unknown') AS code_region,
           coalesce(code_departement, 'unknown') AS code_departement
    FROM operated_records LEFT JOIN label_areas USING (gare_depart)
), levels AS (
    SELECT 'department' AS area_level, * FROM placed
    UNION ALL SELECT 'region', * REPLACE ('all' AS code_departement) FROM placed
    UNION ALL
    SELECT 'network', * REPLACE ('all' AS code_region, 'all' AS code_departement) FROM placed
)
SELECT month_start, area_level, code_region, code_departement, count(*) AS n_records,
       sum(ran)::BIGINT AS trains_ran, sum(late_arrivals)::BIGINT AS late_arrivals,
       sum(late_arrivals) / sum(ran) AS late_rate
FROM levels
GROUP BY month_start, area_level, code_region, code_departement
