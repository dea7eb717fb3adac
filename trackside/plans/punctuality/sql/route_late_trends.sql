-- uses: route_months
SELECT gare_depart, gare_arrivee, month_start, trains_ran, late_rate,
       max(past_rate) FILTER (age = 1) AS rate_month_before,
       max(past_rate) FILTER (age = 12) AS rate_year_before,
       sum(past_late) FILTER (age < 12) / sum(past_ran) FILTER (age < 12) AS rate_12_months,
       count(*) FILTER (age < 12) AS n_months
FROM (
    SELECT present.*, date_diff('month', past.month_start, present.month_start) AS age,
           past.late_rate AS past_rate, past.late_arrivals AS past_late, past.trains_ran AS past_ran
    FROM route_months present JOIN route_months past USING (gare_depart, gare_arrivee)
    WHERE age BETWEEN 0 AND 12
)
GROUP BY ALL
