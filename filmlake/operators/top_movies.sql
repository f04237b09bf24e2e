-- The hundred best filtered titles by weighted score.
SELECT CAST(row_number() OVER (ORDER BY weighted_score DESC NULLS LAST, numVotes DESC NULLS LAST,
                               averageRating DESC NULLS LAST, tconst) AS INTEGER) AS rank,
       tconst, primaryTitle, startYear, genre, averageRating, numVotes, director
FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY genre ASC NULLS LAST) AS rn
    FROM filtered_movies
) WHERE rn = 1
ORDER BY rank
LIMIT 100
