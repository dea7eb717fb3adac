-- uses: repaired_codes
SELECT d.narrow AS code_departement, nom_departement, r.narrow AS code_region, nom_region, src_pos
FROM departements
JOIN repaired_codes d ON d.raw = departements.code_departement
LEFT JOIN repaired_codes r ON r.raw = departements.code_region
QUALIFY row_number() OVER (PARTITION BY d.narrow ORDER BY src_pos) = 1
