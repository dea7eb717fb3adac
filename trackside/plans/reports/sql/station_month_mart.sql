-- uses: current_records, label_areas, label_weather
WITH totals AS (
    SELECT gare_depart, month_start, count(*) AS n_routes,
           sum(COLUMNS(['trains_planned', 'trains_cancelled', 'late_arrivals']))::BIGINT
    FROM current_records
    WHERE trains_cancelled BETWEEN 0 AND trains_planned
      AND late_arrivals BETWEEN 0 AND trains_planned - trains_cancelled
    GROUP BY gare_depart, month_start
)
SELECT totals.*, trains_cancelled / nullif(trains_planned, 0) AS cancel_rate,
       late_arrivals / nullif(trains_planned - trains_cancelled, 0) AS late_rate,
       code_departement, code_region,
       temperature_2m_mean, precipitation_sum, snowfall_sum, wind_gusts_10m_max
FROM totals
LEFT JOIN label_areas USING (gare_depart)
LEFT JOIN label_weather USING (gare_depart, month_start)
