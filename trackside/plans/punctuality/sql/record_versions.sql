-- uses: dated_records
SELECT DISTINCT ON (record_id) *
FROM dated_records
WHERE service IS NOT NULL AND gare_depart IS NOT NULL AND gare_arrivee IS NOT NULL
  AND month_start IS NOT NULL
