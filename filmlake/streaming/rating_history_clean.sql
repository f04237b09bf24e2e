-- One row per title and snapshot with the latest delivery applied.
SELECT tconst, snapshot_ts, averageRating, numVotes, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, snapshot_ts ORDER BY ingested_at DESC,
                                 numVotes DESC NULLS LAST, averageRating DESC NULLS LAST) AS rn
    FROM rating_snapshots
) WHERE rn = 1
