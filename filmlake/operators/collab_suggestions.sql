-- Ten actors for every director whom directors with the same regular actors cast, but the director never did.
WITH peers AS (
    SELECT DISTINCT a.director, b.director AS peer
    FROM collab_pair_counts a JOIN collab_pair_counts b ON a.actor = b.actor AND a.director <> b.director
), scores AS (
    SELECT p.director, c.actor, CAST(sum(c.films) AS BIGINT) AS score
    FROM peers p JOIN collab_pair_counts c ON c.director = p.peer
    GROUP BY ALL
)
SELECT director, CAST(row_number() OVER (PARTITION BY director ORDER BY score DESC, actor) AS INTEGER) AS rank, actor, score
FROM scores s
WHERE actor <> director AND NOT EXISTS (FROM collab_edges e WHERE e.director = s.director AND e.actor = s.actor)
QUALIFY rank <= 10
