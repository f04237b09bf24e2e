-- Filtered rows whose title matches the search expression, case ignored.
SELECT tconst, genre, primaryTitle FROM filtered_movies
WHERE regexp_matches(coalesce(primaryTitle, ''), '(?i)ночь|fire')
