-- Each title's last rating and votes of a month, and what changed since its month before.
WITH months AS (
    SELECT tconst, CAST(date_trunc('month', snapshot_ts) AS DATE) AS month,
        arg_max(averageRating, snapshot_ts) AS averageRating, arg_max(numVotes, snapshot_ts) AS numVotes
    FROM rating_history_clean
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
    GROUP BY 1, 2
)
SELECT tconst, month, averageRating, numVotes,
    averageRating - lag(averageRating) OVER earlier AS rating_change,
    numVotes - lag(numVotes) OVER earlier AS votes_gained
FROM months
WINDOW earlier AS (PARTITION BY tconst ORDER BY month)
