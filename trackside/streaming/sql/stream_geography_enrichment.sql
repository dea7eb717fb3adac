-- uses: dated_records, label_areas
SELECT coalesce(code_region, 'unknown') AS code_region, month_start,
       count(DISTINCT record_id) AS n_records, count(DISTINCT gare_depart) AS n_stations,
       max(published_at) AS last_published
FROM dated_records LEFT JOIN label_areas USING (gare_depart)
WHERE month_start IS NOT NULL
GROUP BY 1, 2
