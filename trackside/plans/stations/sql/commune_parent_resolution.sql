-- uses: best_commune_rows, repaired_codes
WITH RECURSIVE links AS (
    SELECT b.com, b.dep, wide AS parent
    FROM best_commune_rows b JOIN communes USING (src_pos)
    LEFT JOIN repaired_codes ON raw = comparent
), walks AS (
    SELECT com AS origin, com, dep, parent, [com] AS visited FROM links
    UNION ALL
    SELECT origin, links.com, links.dep, links.parent, list_append(visited, links.com)
    FROM walks JOIN links ON links.com = walks.parent
    WHERE walks.dep IS NULL AND NOT list_contains(visited, links.com)
)
SELECT origin AS com, if(dep IS NOT NULL, walks.com, NULL) AS resolved_com, dep,
       if(dep IS NOT NULL, len(visited) - 1, NULL)::INT AS n_hops,
       CASE WHEN dep IS NOT NULL THEN 'resolved'
            WHEN list_contains(visited, parent) THEN 'cycle'
            ELSE 'dead_end' END AS verdict
FROM walks
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY len(visited) DESC) = 1
