-- Per release year and genre of the catalogue: distinct titles, mean rating, vote total.
SELECT startYear AS year, genre, count(DISTINCT tconst) AS count, avg(averageRating) AS avg_rating,
       CAST(coalesce(sum(numVotes), 0) AS BIGINT) AS total_votes
FROM movies_clean
WHERE genre IS NOT NULL
GROUP BY startYear, genre
ORDER BY year, genre
