-- uses: current_records
WITH shares AS (
    SELECT gare_depart, year(month_start)::INT AS report_year, substr(source, 5) AS cause,
           late_arrivals * pct / 100 AS trains
    FROM (UNPIVOT current_records ON COLUMNS('^pct_') INTO NAME source VALUE pct)
    WHERE late_arrivals > 0 AND pct BETWEEN 0 AND 100
    QUALIFY count(*) OVER (PARTITION BY record_id) = 6
)
SELECT gare_depart, report_year, cause, sum(trains) AS late_trains,
       sum(trains) / nullif(sum(sum(trains)) OVER (PARTITION BY gare_depart, report_year), 0)
           AS cause_share
FROM shares
GROUP BY gare_depart, report_year, cause
