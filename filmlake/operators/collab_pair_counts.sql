-- Films per ordered director-actor pair, at least three.
SELECT director, actor, count(*) AS films FROM collab_edges
GROUP BY director, actor HAVING count(*) >= 3
