-- Distinct snapshot rows and distinct titles per UTC day of measurement.
SELECT day, count(*) AS snapshots, count(DISTINCT tconst) AS titles FROM (
    SELECT DISTINCT CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, tconst, snapshot_ts, averageRating, numVotes, ingested_at
    FROM rating_snapshots
) GROUP BY day
