WITH flags AS (
    UNPIVOT (
        SELECT 'regularite_liaisons' AS table_name,
               COLUMNS(*) IS NULL
                   OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'
        FROM regularite_liaisons
        UNION ALL BY NAME
        SELECT 'weather_daily' AS table_name, COLUMNS(*) IS NULL OR COLUMNS(*)::VARCHAR LIKE '%nan'
        FROM weather_daily
        UNION ALL BY NAME SELECT 'gares' AS table_name, COLUMNS(*) IS NULL FROM gares
        UNION ALL BY NAME SELECT 'communes' AS table_name, COLUMNS(*) IS NULL FROM communes
        UNION ALL BY NAME SELECT 'departements' AS table_name, COLUMNS(*) IS NULL FROM departements
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE is_missing
), counted AS (
    SELECT table_name, column_name, count(is_missing) AS n_rows,
           count(*) FILTER (is_missing) AS n_missing
    FROM information_schema.columns LEFT JOIN flags USING (table_name, column_name)
    WHERE table_name IN ('regularite_liaisons', 'weather_daily', 'gares', 'communes',
                         'departements')
    GROUP BY ALL
)
SELECT table_name, column_name, n_rows, (count(*) OVER (PARTITION BY table_name))::INT AS n_columns,
       n_missing,
       (row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name))::INT
           AS missing_rank
FROM counted
