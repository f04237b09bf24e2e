-- Per genre, its ten best filtered rows by weighted score.
SELECT genre, CAST(rank AS INTEGER) AS rank, tconst, primaryTitle, weighted_score, numVotes
FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY weighted_score DESC NULLS LAST,
                                 numVotes DESC NULLS LAST, averageRating DESC NULLS LAST, tconst) AS rank
    FROM filtered_movies WHERE genre IS NOT NULL
) WHERE rank <= 10
