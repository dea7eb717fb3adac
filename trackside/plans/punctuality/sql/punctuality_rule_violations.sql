-- uses: dated_records
WITH tested AS (
    SELECT DISTINCT record_id,
           month_start IS NULL AS bad_month,
           gare_depart IS NULL OR gare_arrivee IS NULL AS no_label,
           trains_planned < 0 OR trains_cancelled < 0 OR late_departures < 0 OR late_arrivals < 0
               OR late_over_15 < 0 OR late_over_30 < 0 OR late_over_60 < 0 AS negative_count,
           trains_cancelled > trains_planned AS cancelled_over_planned,
           late_arrivals > trains_planned - trains_cancelled AS late_over_ran,
           late_over_15 > late_arrivals OR late_over_30 > late_over_15
               OR late_over_60 > late_over_30 AS bands_out_of_order,
           mean_departure_delay < 0 OR mean_arrival_delay < 0
               OR mean_delay_15_air < 0 AS negative_delay,
           NOT isnan(causes) AND abs(causes - 100) > 0.5 AS causes_not_100
    FROM (
        SELECT *, pct_external + pct_infrastructure + pct_traffic + pct_rolling_stock
                  + pct_station + pct_passengers AS causes
        FROM dated_records
    )
)
SELECT record_id, rule_name
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE record_id) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
