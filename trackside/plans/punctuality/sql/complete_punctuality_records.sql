SELECT record_id, periode, gare_depart, gare_arrivee, trains_planned, count(*) AS n_copies,
       n_missing, n_missing = 0 AS is_complete
FROM (
    SELECT *,
           ((service IS NULL)::INT
            + len([1 FOR n IN [journey_min, trains_cancelled, late_departures, late_arrivals,
                               late_over_15, late_over_30, late_over_60] IF n IS NULL])
            + len([1 FOR x IN [mean_departure_delay, mean_arrival_delay, pct_external,
                               pct_infrastructure, pct_traffic, pct_rolling_stock, pct_station,
                               pct_passengers] IF x IS NULL OR isnan(x)]))::INT AS n_missing
    FROM regularite_liaisons
)
WHERE periode IS NOT NULL AND gare_depart IS NOT NULL AND gare_arrivee IS NOT NULL
  AND trains_planned IS NOT NULL
GROUP BY ALL
