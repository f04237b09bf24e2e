-- Kept pairs whose both people are among the top people.
SELECT director, actor, films FROM collab_pair_counts
WHERE director IN (SELECT name FROM collab_top_people) AND actor IN (SELECT name FROM collab_top_people)
