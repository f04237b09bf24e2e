-- The fifty capped pairs with the most films together.
SELECT CAST(row_number() OVER (ORDER BY films DESC, director, actor) AS INTEGER) AS rank, director, actor, films
FROM collab_pairs_capped ORDER BY films DESC, director, actor LIMIT 50
