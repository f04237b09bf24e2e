-- For every pool title, its ten nearest other pool titles.
WITH p AS (
    SELECT tconst, averageRating AS r, CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[] ELSE string_split(genres, ',') END AS g
    FROM rec_pool
),
scored AS (
    SELECT a.tconst AS seed, b.tconst,
           (len(list_intersect(a.g, b.g)) + a.r * b.r) / sqrt((len(a.g) + a.r * a.r) * (len(b.g) + b.r * b.r)) AS similarity
    FROM p a, p b WHERE a.tconst <> b.tconst
)
SELECT seed, CAST(rank AS INTEGER) AS rank, tconst, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY seed ORDER BY round(similarity, 9) DESC, tconst) AS rank FROM scored
) WHERE rank <= 10
