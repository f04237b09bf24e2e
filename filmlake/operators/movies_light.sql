-- Popular recent catalogue rows in the light eight-column projection.
SELECT tconst, primaryTitle, startYear, runtimeMinutes, genres, averageRating, numVotes, isAdult
FROM movies_clean
WHERE numVotes >= 10000 AND startYear >= 1990
