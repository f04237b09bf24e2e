-- Filtered rows whose packed regions contain a chosen code as a substring.
SELECT tconst, genre, regions FROM filtered_movies
WHERE contains(coalesce(regions, ''), 'AS') OR contains(coalesce(regions, ''), 'DE')
