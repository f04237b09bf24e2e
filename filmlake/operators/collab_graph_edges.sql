-- Undirected weighted edges of the capped network.
SELECT least(director, actor) AS src, greatest(director, actor) AS dst, CAST(max(films) AS BIGINT) AS weight
FROM collab_pairs_capped
WHERE director IS NOT NULL AND actor IS NOT NULL AND director <> '' AND actor <> ''
GROUP BY 1, 2
