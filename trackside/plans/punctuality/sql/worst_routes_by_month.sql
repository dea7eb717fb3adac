-- uses: route_months
SELECT month_start,
       (row_number() OVER (
           PARTITION BY month_start
           ORDER BY late_rate DESC, trains_ran DESC, gare_depart, gare_arrivee
       ))::INT AS late_rank,
       gare_depart, gare_arrivee, trains_ran, late_arrivals, late_rate
FROM route_months
WHERE trains_ran >= 30
QUALIFY late_rank <= 10
