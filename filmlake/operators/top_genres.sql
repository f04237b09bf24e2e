-- The twenty genres with the highest mean rating.
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, genre) AS INTEGER) AS rank, genre, avg_rating
FROM rating_by_genre
ORDER BY avg_rating DESC NULLS LAST, genre
LIMIT 20
