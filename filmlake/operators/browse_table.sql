-- One row per filtered title: its row with the smallest genre.
SELECT tconst, primaryTitle, startYear, genre, averageRating, numVotes, director
FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY genre ASC NULLS LAST) AS rn
    FROM filtered_movies
) WHERE rn = 1
