SELECT src_pos, position_geographique, numbers[1] AS latitude, numbers[2] AS longitude
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(part, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 THEN TRY_CAST(regexp_replace(part, '\s', '', 'g') AS DOUBLE) END
            FOR part IN string_split(position_geographique, ',')] AS numbers
    FROM gares
)
