-- The recommender pool: the 8000 most-voted light rows, then one row per title.
SELECT DISTINCT * FROM (
    SELECT tconst, primaryTitle, startYear, runtimeMinutes, genres, averageRating, numVotes, isAdult
    FROM movies_clean
    WHERE numVotes >= 10000 AND startYear >= 1970
    ORDER BY numVotes DESC, tconst
    LIMIT 8000
)
