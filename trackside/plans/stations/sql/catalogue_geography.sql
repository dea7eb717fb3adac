-- uses: repaired_codes, best_commune_rows, first_department_rows
SELECT g.src_pos, wide AS code_commune, code_departement, nom_departement, code_region, nom_region,
       CASE WHEN wide IS NULL THEN 'no_code'
            WHEN com IS NULL THEN 'unknown_commune'
            WHEN dep IS NULL THEN 'no_department'
            WHEN code_departement IS NULL THEN 'unknown_department'
            ELSE 'resolved' END AS verdict
FROM gares g
LEFT JOIN repaired_codes ON raw = g.code_commune
LEFT JOIN best_commune_rows ON com = wide
LEFT JOIN first_department_rows ON code_departement = dep
