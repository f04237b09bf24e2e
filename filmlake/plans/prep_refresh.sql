-- Stage audit of the whole catalogue build.
WITH tok(t) AS (
    VALUES (''), ('\N'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
           ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'),
           ('None'), ('n/a'), ('nan'), ('null')
),
typed AS (
    SELECT tconst,
           CASE WHEN titleType IN (SELECT t FROM tok) THEN NULL ELSE titleType END AS titleType,
           CASE WHEN startYear IN (SELECT t FROM tok) THEN NULL ELSE TRY_CAST(startYear AS DOUBLE) END AS sy
    FROM title_basics
),
year_movies AS (SELECT tconst FROM typed WHERE titleType = 'movie' AND sy = floor(sy) AND sy >= 1990)
SELECT 'year_filter' AS stage, count(*) AS rows, CAST(NULL AS BIGINT) AS titles FROM year_movies
UNION ALL SELECT 'vote_filter', count(DISTINCT tconst), NULL FROM movies_clean
UNION ALL SELECT 'movies_clean', count(*), count(DISTINCT tconst) FROM movies_clean
UNION ALL SELECT 'agg_year_genre', count(*), NULL FROM agg_year_genre
UNION ALL SELECT 'agg_decade_genre', count(*), NULL FROM agg_decade_genre
UNION ALL SELECT 'collab_edges', count(*), count(DISTINCT tconst) FROM collab_edges
