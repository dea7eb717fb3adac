-- uses: current_steps
SELECT *
FROM current_steps
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, obs_day ORDER BY response_id DESC, local_time DESC
) = 1
