-- uses: station_reference
SELECT gare_depart, gare_clean, count(DISTINCT record_id) AS n_records,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM regularite_liaisons JOIN station_reference USING (gare_depart)
WHERE nom_gare IS NULL
GROUP BY ALL
