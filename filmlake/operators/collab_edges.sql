-- Distinct (title, director name, actor name) triples of the retained movies.
WITH tok(t) AS (
    VALUES (''), ('\N'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
           ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'),
           ('None'), ('n/a'), ('nan'), ('null')
),
people AS (
    SELECT nconst, CASE WHEN primaryName IN (SELECT t FROM tok) THEN NULL ELSE primaryName END AS name
    FROM name_basics
),
titles AS (SELECT DISTINCT tconst FROM movies_clean),
d AS (
    SELECT p.tconst, n.name AS director FROM title_principals p JOIN people n ON p.nconst = n.nconst
    WHERE p.category = 'director' AND p.tconst IN (SELECT tconst FROM titles) AND n.name IS NOT NULL
),
a AS (
    SELECT p.tconst, n.name AS actor FROM title_principals p JOIN people n ON p.nconst = n.nconst
    WHERE p.category IN ('actor', 'actress') AND p.tconst IN (SELECT tconst FROM titles) AND n.name IS NOT NULL
)
SELECT DISTINCT d.tconst, d.director, a.actor FROM d JOIN a ON d.tconst = a.tconst
