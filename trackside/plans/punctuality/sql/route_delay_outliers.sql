-- uses: route_months
WITH centred AS (
    SELECT gare_depart, gare_arrivee, month_start, late_rate,
           median(late_rate) OVER route AS median_rate
    FROM route_months
    WINDOW route AS (PARTITION BY gare_depart, gare_arrivee)
    QUALIFY count(*) OVER route >= 12
), scaled AS (
    SELECT *, median(abs(late_rate - median_rate)) OVER (PARTITION BY gare_depart, gare_arrivee)
               AS spread
    FROM centred
)
SELECT *, if(spread >= 1e-9, (late_rate - median_rate) / spread, NULL) AS outlier_score
FROM scaled
