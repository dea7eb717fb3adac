-- uses: operated_records
SELECT gare_depart, gare_arrivee, month_start, sum(ran)::BIGINT AS trains_ran,
       sum(late_arrivals)::BIGINT AS late_arrivals, sum(late_arrivals) / sum(ran) AS late_rate
FROM operated_records
GROUP BY gare_depart, gare_arrivee, month_start
