-- uses: repaired_codes
SELECT source_column, src_pos, raw_code, if(is_wide, wide, narrow) AS clean_code
FROM (
    SELECT 'gares.code_commune', src_pos, code_commune, true FROM gares
    UNION ALL SELECT 'communes.com', src_pos, com, true FROM communes
    UNION ALL SELECT 'communes.dep', src_pos, dep, false FROM communes
    UNION ALL SELECT 'communes.reg', src_pos, reg, false FROM communes
    UNION ALL
    SELECT 'departements.code_departement', src_pos, code_departement, false FROM departements
    UNION ALL SELECT 'departements.code_region', src_pos, code_region, false FROM departements
) AS listed(source_column, src_pos, raw_code, is_wide)
LEFT JOIN repaired_codes ON raw = raw_code
