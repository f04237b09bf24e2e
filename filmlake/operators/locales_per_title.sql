-- Sorted distinct regions and languages of every title with alternative titles.
WITH tok(t) AS (
    VALUES (''), ('\N'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
           ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'),
           ('None'), ('n/a'), ('nan'), ('null')
),
a AS (
    SELECT titleId AS tconst,
           CASE WHEN region IN (SELECT t FROM tok) THEN NULL ELSE region END AS region,
           CASE WHEN language IN (SELECT t FROM tok) THEN NULL ELSE language END AS language
    FROM title_akas
)
SELECT tconst,
       CASE WHEN count(region) > 0 THEN array_to_string(list_sort(list_distinct(list(region))), ',') END AS regions,
       CASE WHEN count(language) > 0 THEN array_to_string(list_sort(list_distinct(list(language))), ',') END AS languages
FROM a GROUP BY tconst
