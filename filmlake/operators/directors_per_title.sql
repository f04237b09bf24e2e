-- Sorted distinct director names of every title with a named director credit.
WITH tok(t) AS (
    VALUES (''), ('\N'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
           ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'),
           ('None'), ('n/a'), ('nan'), ('null')
),
people AS (
    SELECT nconst, CASE WHEN primaryName IN (SELECT t FROM tok) THEN NULL ELSE primaryName END AS name
    FROM name_basics
)
SELECT p.tconst, array_to_string(list_sort(list_distinct(list(n.name))), ', ') AS director
FROM title_principals p JOIN people n ON p.nconst = n.nconst
WHERE p.category = 'director' AND n.name IS NOT NULL
GROUP BY p.tconst
