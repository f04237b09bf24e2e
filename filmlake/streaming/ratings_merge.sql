-- Current ratings with the feed's latest complete values merged in.
WITH upd AS (SELECT tconst, averageRating, numVotes FROM ratings_latest_stream
             WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL)
SELECT tconst, averageRating, numVotes FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM upd)
UNION ALL
SELECT tconst, averageRating, numVotes FROM upd
