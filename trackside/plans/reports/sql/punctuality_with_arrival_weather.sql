-- uses: dated_records, name_keys, normalize_names, parse_positions, position_months
WITH labels AS (
    SELECT DISTINCT label, coalesce(catalogue_name, label) AS name
    FROM (SELECT unnest([gare_depart, gare_arrivee]) AS label FROM regularite_liaisons)
    LEFT JOIN station_aliases ON raw_label = label
    WHERE NOT regexp_full_match(label, '\pN+')
      AND label NOT IN (SELECT raw_label FROM foreign_labels)
), places AS (
    SELECT DISTINCT label, latitude, longitude
    FROM labels JOIN name_keys USING (name) JOIN normalize_names USING (gare_clean)
    JOIN parse_positions USING (src_pos)
), different AS (
    SELECT label, month_start, COLUMNS('_(mean|max|min|sum|duration)$')
    FROM places JOIN position_months USING (latitude, longitude)
    QUALIFY row_number() OVER (
        PARTITION BY label, month_start,
            [temperature_2m_mean + 100, temperature_2m_max, temperature_2m_min,
             precipitation_sum, rain_sum, snowfall_sum,
             wind_speed_10m_max, wind_gusts_10m_max, daylight_duration]::FLOAT[]
    ) = 1
), means AS (
    SELECT label, month_start, count(*) AS n_weather, avg(COLUMNS('_(mean|max|min|sum|duration)$'))
    FROM different
    GROUP BY label, month_start
), dep AS (
    SELECT COLUMNS('(.+)') AS 'dep_\1' FROM means
), arr AS (
    SELECT COLUMNS('(.+)') AS 'arr_\1' FROM means
)
SELECT DISTINCT record_id, service, gare_depart, gare_arrivee, month_start,
       trains_planned, trains_cancelled, late_arrivals,
       coalesce(dep_n_weather, 0) AS dep_n_weather,
       dep.* EXCLUDE (dep_label, dep_month_start, dep_n_weather),
       coalesce(arr_n_weather, 0) AS arr_n_weather,
       arr.* EXCLUDE (arr_label, arr_month_start, arr_n_weather)
FROM dated_records
LEFT JOIN dep ON dep_label = gare_depart AND dep_month_start = month_start
LEFT JOIN arr ON arr_label = gare_arrivee AND arr_month_start = month_start
