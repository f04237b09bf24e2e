-- Per release year and genre of the feed-updated catalogue.
SELECT startYear AS year, genre, count(DISTINCT tconst) AS count, avg(averageRating) AS avg_rating,
       CAST(coalesce(sum(numVotes), 0) AS BIGINT) AS total_votes
FROM movies_clean_incremental
WHERE genre IS NOT NULL
GROUP BY startYear, genre
