-- Per director name: catalogue titles, mean title rating, total votes and best title.
WITH tok(t) AS (
    VALUES (''), ('\N'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
           ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'),
           ('None'), ('n/a'), ('nan'), ('null')
),
people AS (
    SELECT nconst, CASE WHEN primaryName IN (SELECT t FROM tok) THEN NULL ELSE primaryName END AS name
    FROM name_basics
),
t AS (SELECT DISTINCT tconst, averageRating, numVotes, weighted_score FROM movies_clean),
d AS (
    SELECT DISTINCT p.tconst, n.name AS director
    FROM title_principals p JOIN people n ON p.nconst = n.nconst
    WHERE p.category = 'director' AND n.name IS NOT NULL
)
SELECT d.director, count(*) AS titles, avg(t.averageRating) AS avg_rating,
       CAST(coalesce(sum(t.numVotes), 0) AS BIGINT) AS total_votes,
       arg_min(t.tconst, (coalesce(-t.weighted_score, 'inf'::DOUBLE), t.tconst)) AS best_tconst
FROM d JOIN t ON d.tconst = t.tconst
GROUP BY d.director
