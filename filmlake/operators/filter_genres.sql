-- Filtered rows of the chosen genres.
SELECT tconst, genre, genres, averageRating FROM filtered_movies
WHERE genre IN ('Drama', 'Sci-Fi')
