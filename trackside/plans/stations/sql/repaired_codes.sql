-- Every text that is used as a code, repaired to both widths.
WITH codes AS (
    SELECT code_commune AS raw FROM gares
    UNION SELECT unnest([com, dep, reg, comparent]) FROM communes
    UNION SELECT unnest([code_departement, code_region]) FROM departements
), stripped AS (
    SELECT raw, regexp_replace(replace(raw, '.0', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS code
    FROM codes
), parted AS (
    SELECT raw, length(code) AS size, regexp_extract(code, '^[+-]') AS sign,
           regexp_replace(code, '^[+-]', '') AS rest
    FROM stripped
    WHERE code NOT IN ('', 'nan', 'None', '<NA>')
)
SELECT raw,
       sign || repeat('0', greatest(5 - size, 0)) || rest AS wide,
       sign || repeat('0', greatest(2 - size, 0)) || rest AS narrow
FROM parted
