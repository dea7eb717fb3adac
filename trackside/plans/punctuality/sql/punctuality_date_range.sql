-- uses: dated_records
SELECT min(period_day)::VARCHAR AS start_date, last_day(max(period_day))::VARCHAR AS end_date,
       count(period_day) AS n_readable, count(periode) - count(period_day) AS n_unreadable,
       count(*) - count(periode) AS n_null
FROM dated_records
