-- The 150 names with the highest degree.
SELECT name, score FROM collab_degree ORDER BY score DESC, name LIMIT 150
