-- uses: weather_backfill_ranges
SELECT first_day, last_day,
       (row_number() OVER (PARTITION BY first_day, last_day ORDER BY latitude, longitude) + 9) // 10
           AS request_no,
       latitude, longitude
FROM (SELECT DISTINCT first_day, last_day, latitude, longitude FROM weather_backfill_ranges)
