-- TF-IDF weights of every title in the genre, director and decade spaces.
WITH texts AS (
    SELECT tconst, 'genre' AS space, genres AS text FROM rec_base
    UNION ALL SELECT tconst, 'director', director FROM rec_base
    UNION ALL SELECT tconst, 'decade', decade_bucket FROM rec_base
),
toks AS (SELECT tconst, space, unnest(regexp_extract_all(lower(text), '[^,\s]+')) AS token FROM texts),
tf AS (SELECT tconst, space, token, count(*) AS tf FROM toks GROUP BY ALL),
df AS (SELECT space, token, count(DISTINCT tconst) AS df FROM tf GROUP BY ALL),
n AS (SELECT count(*) AS n FROM rec_base),
raw AS (SELECT tf.tconst, tf.space, tf.token, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw
        FROM tf JOIN df USING (space, token), n)
SELECT tconst, space, token, raw / sqrt(sum(raw * raw) OVER (PARTITION BY tconst, space)) AS weight FROM raw
