-- The pool title each display label resolves to.
SELECT label, tconst FROM (
    SELECT coalesce(primaryTitle, 'Untitled') || ' (' || coalesce(CAST(startYear AS VARCHAR), '?') || ')' AS label,
           tconst,
           row_number() OVER (PARTITION BY coalesce(primaryTitle, 'Untitled') || ' (' || coalesce(CAST(startYear AS VARCHAR), '?') || ')'
                              ORDER BY numVotes DESC, averageRating DESC, tconst) AS rn
    FROM rec_pool
) WHERE rn = 1
