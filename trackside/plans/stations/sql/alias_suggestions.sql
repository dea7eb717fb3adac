-- uses: station_reference, name_keys, normalize_names
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY gare_clean) AS size
    FROM (
        SELECT DISTINCT gare_clean,
               unnest([substr(gare_clean, i, 3) FOR i IN range(1, length(gare_clean) - 1)]) AS gram
        FROM name_keys
    )
), scored AS (
    SELECT gare_depart, theirs.gare_clean AS candidate_key,
           count(*) / (min(own.size) + min(theirs.size) - count(*)) AS similarity
    FROM station_reference
    JOIN grams own USING (gare_clean)
    JOIN grams theirs USING (gram)
    WHERE nom_gare IS NULL AND theirs.gare_clean IN (SELECT gare_clean FROM normalize_names)
    GROUP BY gare_depart, theirs.gare_clean
)
SELECT gare_depart,
       (row_number() OVER (PARTITION BY gare_depart ORDER BY similarity DESC, candidate_key))::INT
           AS suggestion_rank,
       candidate_key, similarity
FROM scored
WHERE similarity >= 0.5
QUALIFY suggestion_rank <= 3
