-- Filtered rows whose packed languages contain a chosen code as a substring.
SELECT tconst, genre, languages FROM filtered_movies
WHERE contains(coalesce(languages, ''), 'mn') OR contains(coalesce(languages, ''), 'fr')
