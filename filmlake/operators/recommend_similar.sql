-- The ten pool titles most similar to the most popular pool title.
WITH p AS (
    SELECT *, CASE WHEN genres IS NULL OR genres = '' THEN []::VARCHAR[] ELSE string_split(genres, ',') END AS g
    FROM rec_pool
),
seed AS (SELECT * FROM p ORDER BY numVotes DESC, averageRating DESC, tconst LIMIT 1),
scored AS (
    SELECT p.tconst,
           (len(list_intersect(s.g, p.g)) + s.averageRating * p.averageRating)
             / sqrt((len(s.g) + s.averageRating * s.averageRating) * (len(p.g) + p.averageRating * p.averageRating)) AS similarity,
           p.primaryTitle, p.startYear, p.averageRating, p.numVotes
    FROM p, seed s WHERE p.tconst <> s.tconst
)
SELECT CAST(row_number() OVER (ORDER BY round(similarity, 9) DESC, tconst) AS INTEGER) AS rank,
       tconst, similarity, primaryTitle, startYear, averageRating, numVotes
FROM scored ORDER BY round(similarity, 9) DESC, tconst LIMIT 10
