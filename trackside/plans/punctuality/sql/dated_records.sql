SELECT *, date_trunc('month', period_day)::DATE AS month_start
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(periode, '\d{4}-\d\d')
                THEN TRY_CAST(periode || '-01' AS DATE)
                WHEN regexp_full_match(periode, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(periode AS DATE)
           END AS period_day
    FROM regularite_liaisons
)
