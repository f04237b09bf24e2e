-- Per year and genre: titles and their share of the year's titles.
WITH c AS (SELECT startYear AS year, genre, count(*) AS titles FROM movies_clean WHERE genre IS NOT NULL GROUP BY ALL),
y AS (SELECT startYear AS year, count(DISTINCT tconst) AS year_titles FROM movies_clean GROUP BY ALL)
SELECT c.year, c.genre, c.titles, c.titles / y.year_titles AS share FROM c JOIN y ON c.year = y.year
