-- Node and edge counts of the capped network.
SELECT (SELECT count(DISTINCT n) FROM (SELECT src AS n FROM collab_graph_edges UNION ALL SELECT dst FROM collab_graph_edges)) AS nodes,
       (SELECT count(*) FROM collab_graph_edges) AS edges
