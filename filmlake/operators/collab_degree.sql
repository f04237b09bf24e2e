-- Weighted degree of every name over the kept pairs, in both roles.
SELECT name, CAST(sum(films) AS BIGINT) AS score FROM (
    SELECT director AS name, films FROM collab_pair_counts
    UNION ALL
    SELECT actor AS name, films FROM collab_pair_counts
) GROUP BY name
