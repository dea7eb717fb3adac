WITH once AS (
    SELECT DISTINCT ON (response_id) *, count(*) OVER (PARTITION BY response_id) AS n_copies,
           if(interval_s > 0, greatest(ceil((time_end - time_start) / interval_s), 0), NULL)::BIGINT
               AS n_steps,
           [temperature_2m_mean, temperature_2m_max, temperature_2m_min,
            precipitation_sum, rain_sum, snowfall_sum,
            wind_speed_10m_max, wind_gusts_10m_max, daylight_duration] AS lists
    FROM weather_packed
), checked AS (
    SELECT *, time_start + utc_offset_s AS local_start,
           CASE WHEN interval_s <= 0 THEN 'bad_step'
                WHEN len([1 FOR list IN lists IF len(list) = n_steps]) < 9 THEN 'ragged'
                WHEN n_steps = 0 THEN 'empty'
                ELSE 'ok' END AS verdict
    FROM once
)
SELECT response_id, n_copies, verdict, n_steps,
       if(verdict = 'ok', epoch_ms(local_start * 1000)::DATE, NULL) AS first_day,
       if(verdict = 'ok', epoch_ms((local_start + (n_steps - 1) * interval_s) * 1000)::DATE, NULL)
           AS last_day,
       if(verdict = 'ok', len([1 FOR x IN flatten(lists) IF x IS NULL OR isnan(x)]), NULL)
           AS n_missing
FROM checked
