-- Decade x genre count grid for the focus genres, each decade scaled by its largest cell.
WITH a AS (SELECT decade, genre, count FROM agg_decade_genre WHERE genre IN ('Drama', 'Comedy', 'Horror', 'Western')),
p AS (SELECT DISTINCT decade FROM a),
g AS (SELECT DISTINCT genre FROM a),
grid AS (
    SELECT p.decade, g.genre, CAST(coalesce((SELECT avg(count) FROM a WHERE a.decade = p.decade AND a.genre = g.genre), 0) AS DOUBLE) AS value
    FROM p, g
)
SELECT decade, genre,
       coalesce(value / nullif(max(nullif(value, 0)) OVER (PARTITION BY decade), 0), 0) AS value
FROM grid
