-- uses: record_versions
SELECT service, gare_depart, gare_arrivee, (previous + INTERVAL 1 MONTH)::DATE AS first_month,
       (month_start - INTERVAL 1 MONTH)::DATE AS last_month,
       (date_diff('month', previous, month_start) - 1)::INT AS n_months
FROM (
    SELECT *, lag(month_start) OVER (
        PARTITION BY service, gare_depart, gare_arrivee ORDER BY month_start
    ) AS previous
    FROM record_versions
)
WHERE n_months > 0
