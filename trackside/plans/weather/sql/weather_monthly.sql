-- uses: stations_clean, position_months
-- Figures are compared in single precision, because a sum's last digits depend on its order.
-- The mean temperature is moved away from zero for the same reason.
SELECT gare_depart, month_start, COLUMNS('_(mean|max|min|sum|duration)$')
FROM stations_clean JOIN position_months USING (latitude, longitude)
QUALIFY row_number() OVER (
    PARTITION BY gare_depart, month_start,
        [temperature_2m_mean + 100, temperature_2m_max, temperature_2m_min,
         precipitation_sum, rain_sum, snowfall_sum,
         wind_speed_10m_max, wind_gusts_10m_max, daylight_duration]::FLOAT[]
) = 1
