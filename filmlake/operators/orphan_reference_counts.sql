-- Rows of each dump whose title or person id matches no title or person.
SELECT 'title_ratings' AS table_name, 'tconst' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE tconst NOT IN (SELECT tconst FROM title_basics) OR tconst IS NULL) AS orphans FROM title_ratings
UNION ALL
SELECT 'title_principals', 'tconst', count(*), count(*) FILTER (WHERE tconst NOT IN (SELECT tconst FROM title_basics) OR tconst IS NULL) FROM title_principals
UNION ALL
SELECT 'title_principals', 'nconst', count(*), count(*) FILTER (WHERE nconst NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL) OR nconst IS NULL) FROM title_principals
UNION ALL
SELECT 'title_akas', 'titleId', count(*), count(*) FILTER (WHERE titleId NOT IN (SELECT tconst FROM title_basics) OR titleId IS NULL) FROM title_akas
UNION ALL
SELECT 'rating_snapshots', 'tconst', count(*), count(*) FILTER (WHERE tconst NOT IN (SELECT tconst FROM title_basics) OR tconst IS NULL) FROM rating_snapshots
