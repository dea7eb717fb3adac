-- uses: record_versions
SELECT *
FROM record_versions
QUALIFY row_number() OVER (
    PARTITION BY service, gare_depart, gare_arrivee, month_start
    ORDER BY published_at DESC, record_id DESC
) = 1
