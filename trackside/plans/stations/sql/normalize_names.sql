-- uses: name_keys
SELECT src_pos, nom_gare, gare_clean
FROM gares LEFT JOIN name_keys ON name = nom_gare
