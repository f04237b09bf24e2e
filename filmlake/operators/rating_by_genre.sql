-- Mean rating per genre of the filtered catalogue.
SELECT genre, avg(averageRating) AS avg_rating FROM filtered_movies
WHERE genre IS NOT NULL GROUP BY genre
