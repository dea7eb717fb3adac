-- uses: record_versions
SELECT record_id, service, gare_depart, gare_arrivee, month_start,
       (row_number() OVER figure)::INT AS version_no,
       published_at AS valid_from, lead(published_at) OVER figure AS valid_to,
       late_arrivals - lag(late_arrivals) OVER figure AS late_change
FROM record_versions
WINDOW figure AS (
    PARTITION BY service, gare_depart, gare_arrivee, month_start ORDER BY published_at, record_id
)
