-- uses: operated_records, label_weather
SELECT (floor(wind_gusts_10m_max / 20) * 20)::BIGINT AS gust_band, snowfall_sum > 1e-9 AS had_snow,
       count(*) AS n_records, count(DISTINCT gare_depart) AS n_stations,
       sum(late_arrivals) / sum(ran) AS late_rate,
       sum(trains_cancelled) / nullif(sum(trains_planned), 0) AS cancel_rate
FROM operated_records JOIN label_weather USING (gare_depart, month_start)
WHERE wind_gusts_10m_max IS NOT NULL
GROUP BY ALL
