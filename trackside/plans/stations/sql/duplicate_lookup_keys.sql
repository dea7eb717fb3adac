-- uses: name_keys, repaired_codes
SELECT table_name, lookup_key, count(*) AS n_rows, min(src_pos) AS first_pos,
       count(DISTINCT if(table_name = 'gares', wide, narrow)) AS n_targets
FROM (
    SELECT 'gares', gare_clean, src_pos, code_commune FROM gares JOIN name_keys ON name = nom_gare
    UNION ALL
    SELECT 'communes', wide, src_pos, dep FROM communes JOIN repaired_codes ON raw = com
    UNION ALL
    SELECT 'departements', narrow, src_pos, code_region
    FROM departements JOIN repaired_codes ON raw = code_departement
) AS links(table_name, lookup_key, src_pos, target)
LEFT JOIN repaired_codes ON raw = target
GROUP BY ALL
HAVING count(*) > 1
