-- Per decade and genre of the catalogue: distinct titles, mean rating, vote total.
SELECT decade, genre, count(DISTINCT tconst) AS count,
       -- Summed exactly, so that the mean does not depend on the order of rows.
       CAST(sum(CAST(averageRating AS DECIMAL(38, 12))) AS DOUBLE) / count(averageRating) AS avg_rating,
       CAST(coalesce(sum(numVotes), 0) AS BIGINT) AS total_votes
FROM movies_clean
WHERE genre IS NOT NULL
GROUP BY decade, genre
ORDER BY decade, genre
