-- One row per catalogue title, without the genre column.
SELECT DISTINCT tconst, primaryTitle, startYear, averageRating, numVotes, regions, languages, genres,
       director, decade, runtimeMinutes, isAdult
FROM movies_clean
