-- Year x genre grid of mean ratings, absent cells 0.
WITH a AS (SELECT year, genre, avg_rating FROM agg_year_genre),
p AS (SELECT DISTINCT year FROM a),
g AS (SELECT DISTINCT genre FROM a WHERE genre IS NOT NULL)
SELECT p.year, g.genre, CAST(coalesce((SELECT avg(avg_rating) FROM a WHERE a.year = p.year AND a.genre = g.genre), 0) AS DOUBLE) AS value
FROM p, g
