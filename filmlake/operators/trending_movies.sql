-- Ten movies of each day whose votes grew most over the thirty days before.
WITH measured AS (
    SELECT h.tconst, m.primaryTitle, h.snapshot_ts, CAST(h.snapshot_ts AS DATE) AS day, h.numVotes
    FROM rating_history_clean h JOIN (SELECT DISTINCT tconst, primaryTitle FROM movies_clean) m USING (tconst)
    WHERE h.numVotes IS NOT NULL
), gains AS (
    SELECT d.day, tconst, primaryTitle,
        arg_max(numVotes, snapshot_ts) - arg_max(numVotes, snapshot_ts) FILTER (WHERE m.day <= d.day - 30) AS votes_gained
    FROM (SELECT DISTINCT day FROM measured) d JOIN measured m ON m.day <= d.day
    GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY votes_gained DESC, tconst) AS INTEGER) AS rank,
    tconst, primaryTitle, votes_gained
FROM gains WHERE votes_gained > 0
QUALIFY rank <= 10
