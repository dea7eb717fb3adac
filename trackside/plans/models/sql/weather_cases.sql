-- uses: operated_records, label_weather
-- The records from which the weather models learn.
SELECT record_id, service, month_start, ran, late_arrivals,
       temperature_2m_max, precipitation_sum, snowfall_sum, wind_gusts_10m_max
FROM operated_records JOIN label_weather USING (gare_depart, month_start)
WHERE temperature_2m_max + precipitation_sum + snowfall_sum + wind_gusts_10m_max IS NOT NULL
