-- uses: name_keys, normalize_names, parse_positions
WITH routes AS (
    SELECT gare_depart, gare_arrivee, min(journey_min) FILTER (journey_min > 0) AS journey_min
    FROM regularite_liaisons
    WHERE gare_depart IS NOT NULL AND gare_arrivee IS NOT NULL
    GROUP BY ALL
), located AS (
    SELECT raw_label, radians(min(latitude)) AS north, radians(min(longitude)) AS east,
           CASE WHEN max(abs(latitude)) > 90 OR max(abs(longitude)) > 180 THEN 1
                WHEN bool_or(latitude = 0 AND longitude = 0) THEN 2
                WHEN count(DISTINCT (latitude, longitude)) > 1 THEN 4
                ELSE 5 END AS state
    FROM (SELECT DISTINCT unnest([gare_depart, gare_arrivee]) AS raw_label FROM routes)
    ANTI JOIN foreign_labels USING (raw_label)
    LEFT JOIN station_aliases USING (raw_label)
    JOIN name_keys ON name = coalesce(catalogue_name, raw_label)
    JOIN normalize_names USING (gare_clean)
    JOIN parse_positions USING (src_pos)
    WHERE NOT regexp_full_match(raw_label, '\pN+') AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY raw_label
), measured AS (
    SELECT routes.*, coalesce(a.state, 3) AS first_state,
           least(first_state, coalesce(b.state, 3)) AS worst,
           CASE WHEN worst = 5 THEN 2 * 6371 * asin(sqrt(
               sin((b.north - a.north) / 2) ^ 2
               + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2
           )) END AS distance_km
    FROM routes
    LEFT JOIN located a ON a.raw_label = gare_depart
    LEFT JOIN located b ON b.raw_label = gare_arrivee
)
SELECT gare_depart, gare_arrivee, journey_min, distance_km,
       distance_km * 60 / journey_min AS speed_kmh,
       CASE WHEN worst < 5 THEN ['off_globe', 'zero_position', 'unplaced', 'ambiguous'][worst]
            WHEN speed_kmh IS NULL THEN 'untimed'
            WHEN speed_kmh > 320 THEN 'too_fast'
            ELSE 'ok' END AS verdict,
       CASE WHEN worst < 5 THEN if(first_state = worst, gare_depart, gare_arrivee) END AS suspect
FROM measured
