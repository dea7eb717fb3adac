-- uses: parse_positions
WITH places AS (
    SELECT * FROM parse_positions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), points AS (
    SELECT DISTINCT latitude AS point_latitude, longitude AS point_longitude
    FROM weather_packed
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), nearest AS (
    -- Half a degree of latitude is more than 50 km.
    SELECT src_pos, points.*,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(point_latitude - latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(point_latitude))
                 * sin(radians(point_longitude - longitude) / 2) ^ 2
           ))) AS distance_km
    FROM places JOIN points ON point_latitude BETWEEN latitude - 0.5 AND latitude + 0.5
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (
        PARTITION BY src_pos ORDER BY distance_km::DECIMAL(18, 9), point_latitude, point_longitude
    ) = 1
)
SELECT src_pos, point_latitude, point_longitude, distance_km
FROM places LEFT JOIN nearest USING (src_pos)
