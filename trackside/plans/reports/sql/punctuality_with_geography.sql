-- uses: dated_records, label_areas
SELECT DISTINCT record_id, gare_depart, month_start,
       trains_planned, trains_cancelled, late_arrivals,
       code_commune, code_departement, code_region, coalesce(n_communes, 0) AS n_communes
FROM dated_records LEFT JOIN label_areas USING (gare_depart)
