-- uses: info_geo
SELECT gare_depart, min(code_commune) AS code_commune,
       arg_min(code_departement, code_commune) AS code_departement,
       arg_min(code_region, code_commune) AS code_region,
       count(DISTINCT code_commune) AS n_communes
FROM info_geo
GROUP BY gare_depart
