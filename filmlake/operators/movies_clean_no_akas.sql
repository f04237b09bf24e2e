-- The catalogue built without alternative titles: locales are null everywhere.
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS regions, CAST(NULL AS VARCHAR) AS languages)
FROM movies_clean
