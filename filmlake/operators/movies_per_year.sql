-- Distinct filtered titles per release year.
SELECT startYear, count(DISTINCT tconst) AS movies FROM filtered_movies GROUP BY startYear
