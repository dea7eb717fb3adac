-- uses: repaired_codes
SELECT c.wide AS com, d.narrow AS dep, r.narrow AS reg, src_pos,
       (d.narrow IS NULL)::INT + (r.narrow IS NULL)::INT AS n_missing
FROM communes
JOIN repaired_codes c ON c.raw = communes.com
LEFT JOIN repaired_codes d ON d.raw = communes.dep
LEFT JOIN repaired_codes r ON r.raw = communes.reg
QUALIFY row_number() OVER (PARTITION BY c.wide ORDER BY n_missing, src_pos) = 1
