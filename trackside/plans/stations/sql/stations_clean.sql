-- uses: station_reference
SELECT DISTINCT gare_depart, latitude, longitude
FROM station_reference
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
