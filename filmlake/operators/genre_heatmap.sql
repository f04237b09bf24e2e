-- Decade x genre grid of title counts, absent cells 0.
WITH a AS (SELECT decade, genre, count FROM agg_decade_genre),
p AS (SELECT DISTINCT decade FROM a),
g AS (SELECT DISTINCT genre FROM a WHERE genre IS NOT NULL)
SELECT p.decade, g.genre, CAST(coalesce((SELECT avg(count) FROM a WHERE a.decade = p.decade AND a.genre = g.genre), 0) AS DOUBLE) AS value
FROM p, g
