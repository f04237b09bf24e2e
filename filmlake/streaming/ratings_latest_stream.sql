-- Per title of the feed, the values of its newest snapshot.
SELECT tconst, snapshot_ts, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY snapshot_ts DESC, ingested_at DESC,
                                 numVotes DESC NULLS LAST, averageRating DESC NULLS LAST) AS rn
    FROM rating_snapshots
) WHERE rn = 1
