-- uses: station_reference, repaired_codes, best_commune_rows, first_department_rows
SELECT *
FROM (
    SELECT gare_depart, latitude, longitude, com AS code_commune,
           code_departement, nom_departement, code_region, nom_region
    FROM (
        SELECT DISTINCT gare_depart, nom_gare, latitude, longitude, code_commune AS raw
        FROM station_reference
    )
    JOIN repaired_codes USING (raw)
    JOIN best_commune_rows ON com = wide
    JOIN first_department_rows ON code_departement = dep
)
WHERE COLUMNS(*) IS NOT NULL
