-- Per-title base for content similarity.
SELECT tconst, primaryTitle, startYear, coalesce(genres, '') AS genres, coalesce(director, '') AS director,
       averageRating, numVotes,
       coalesce(CAST((startYear // 10) * 10 AS VARCHAR), '') AS decade_bucket,
       coalesce(primaryTitle, 'Untitled') || ' (' || coalesce(CAST(startYear AS VARCHAR), '?') || ')' AS movie_key
FROM (
    SELECT tconst, any_value(primaryTitle) AS primaryTitle, any_value(startYear) AS startYear,
           any_value(genres) AS genres, any_value(director) AS director,
           avg(averageRating) AS averageRating, max(numVotes) AS numVotes
    FROM movies_clean GROUP BY tconst
)
