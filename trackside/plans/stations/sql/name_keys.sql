-- The key of every text that is used as a name. DuckDB has no NFKD, so this strips accents and
-- spells out the compatibility characters that occur in place names.
WITH names AS (
    SELECT nom_gare AS name FROM gares
    UNION SELECT unnest([gare_depart, gare_arrivee]) FROM regularite_liaisons
    UNION SELECT catalogue_name FROM station_aliases
), spelt_out AS (
    SELECT name,
           strip_accents(name).replace(chr(160), ' ').replace('ﬁ', 'fi').replace('ﬂ', 'fl')
               .replace('Ĳ', 'IJ').replace('ĳ', 'ij').replace('½', '12') AS plain
    FROM names
    WHERE name IS NOT NULL
)
SELECT name,
       trim(regexp_replace(upper(regexp_replace(plain, '[^\x00-\x7F]', '', 'g')),
                           '[^A-Z0-9]+', ' ', 'g')) AS gare_clean
FROM spelt_out
