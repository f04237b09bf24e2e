-- Light headline figures over genre rows of popular movies since 1970.
SELECT count(*) AS movies, avg(averageRating) AS avg_rating,
       coalesce(CAST(trunc(median(startYear)) AS BIGINT), 0) AS median_year
FROM movies_clean
WHERE numVotes >= 10000 AND startYear >= 1970
