-- uses: dated_records, stations_clean, clean_readings
SELECT DISTINCT record_id, reading_id, gare_depart, month_start, late_arrivals, obs_day,
       wind_gusts_10m_max
FROM dated_records
JOIN stations_clean USING (gare_depart)
JOIN clean_readings USING (latitude, longitude, month_start)
WHERE wind_gusts_10m_max >= 70
