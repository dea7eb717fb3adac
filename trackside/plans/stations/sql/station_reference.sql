-- uses: name_keys, normalize_names, parse_positions
WITH labels AS (
    SELECT DISTINCT gare_depart, coalesce(catalogue_name, gare_depart) AS gare_match
    FROM regularite_liaisons LEFT JOIN station_aliases ON raw_label = gare_depart
    WHERE NOT regexp_full_match(gare_depart, '\pN+')
      AND gare_depart NOT IN (SELECT raw_label FROM foreign_labels)
), entries AS (
    SELECT gares.*, gare_clean, latitude, longitude
    FROM gares JOIN normalize_names USING (src_pos) JOIN parse_positions USING (src_pos)
)
SELECT gare_depart, gare_match, gare_clean, nom_gare, position_geographique, code_commune,
       latitude, longitude
FROM labels JOIN name_keys ON name = gare_match LEFT JOIN entries USING (gare_clean)
