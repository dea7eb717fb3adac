-- uses: station_reference, stations_clean, info_geo
WITH traffic AS (
    SELECT gare_depart, count(*) AS n_rows,
           coalesce(sum(trains_planned), 0)::BIGINT AS trains_planned
    FROM regularite_liaisons
    WHERE gare_depart IS NOT NULL
    GROUP BY gare_depart
), counted AS (
    SELECT *, gare_depart IN (SELECT raw_label FROM station_aliases) AS is_aliased,
           (SELECT count(nom_gare) FROM station_reference s WHERE s.gare_depart = t.gare_depart)
               AS n_matches,
           (SELECT count(*) FROM stations_clean s WHERE s.gare_depart = t.gare_depart)
               AS n_positions
    FROM traffic t
)
SELECT *,
       CASE WHEN regexp_full_match(gare_depart, '\pN+') THEN 'numeric'
            WHEN gare_depart IN (SELECT raw_label FROM foreign_labels) THEN 'foreign'
            WHEN n_matches = 0 THEN 'unmatched'
            WHEN n_positions = 0 THEN 'no_position'
            WHEN gare_depart NOT IN (SELECT gare_depart FROM info_geo) THEN 'no_geography'
            WHEN n_positions > 1 THEN 'ambiguous'
            ELSE 'resolved' END AS verdict
FROM counted
