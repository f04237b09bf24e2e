-- Distinct region and language codes inside the packed locale columns.
SELECT DISTINCT 'region' AS kind, unnest(string_split(regions, ',')) AS code FROM movies_clean WHERE regions IS NOT NULL
UNION
SELECT DISTINCT 'language' AS kind, unnest(string_split(languages, ',')) AS code FROM movies_clean WHERE languages IS NOT NULL
