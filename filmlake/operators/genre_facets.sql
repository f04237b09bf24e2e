-- Distinct non-null genres of the catalogue.
SELECT DISTINCT genre FROM movies_clean WHERE genre IS NOT NULL
