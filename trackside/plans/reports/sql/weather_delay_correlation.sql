-- uses: operated_records, label_weather
WITH rates AS (
    SELECT gare_depart, month_start, sum(late_arrivals) / sum(ran) AS rate
    FROM operated_records
    GROUP BY ALL
), points AS (
    SELECT gare_depart, measure_name, x, if(x IS NOT NULL, rate, NULL) AS y
    FROM (SELECT * FROM rates JOIN label_weather USING (gare_depart, month_start))
    UNPIVOT INCLUDE NULLS (x FOR measure_name IN (COLUMNS('_(mean|max|min|sum|duration)$')))
)
SELECT gare_depart, measure_name, count(x) AS n_months,
       if(count(x) >= 6 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(x, y), NULL)
           AS correlation
FROM points
GROUP BY gare_depart, measure_name
