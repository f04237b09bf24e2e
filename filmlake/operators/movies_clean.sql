-- The cleaned catalogue in DuckDB SQL: one row per retained movie and canonical genre.
WITH tok(t) AS (
    VALUES (''), ('\N'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
           ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'),
           ('None'), ('n/a'), ('nan'), ('null')
),
basics AS (
    SELECT tconst,
           CASE WHEN titleType IN (SELECT t FROM tok) THEN NULL ELSE titleType END AS titleType,
           CASE WHEN primaryTitle IN (SELECT t FROM tok) THEN NULL ELSE primaryTitle END AS primaryTitle,
           CASE WHEN originalTitle IN (SELECT t FROM tok) THEN NULL ELSE originalTitle END AS originalTitle,
           isAdult,
           CASE WHEN startYear IN (SELECT t FROM tok) THEN NULL ELSE TRY_CAST(startYear AS DOUBLE) END AS sy,
           CASE WHEN endYear IN (SELECT t FROM tok) THEN NULL ELSE TRY_CAST(endYear AS DOUBLE) END AS ey,
           CASE WHEN runtimeMinutes IN (SELECT t FROM tok) THEN NULL ELSE TRY_CAST(runtimeMinutes AS DOUBLE) END AS rt,
           CASE WHEN genres IN (SELECT t FROM tok) THEN NULL ELSE genres END AS genres
    FROM title_basics
),
movies AS (
    SELECT tconst, primaryTitle, originalTitle,
           CASE WHEN sy = floor(sy) THEN TRY_CAST(sy AS BIGINT) END AS startYear,
           CASE WHEN ey = floor(ey) THEN TRY_CAST(ey AS BIGINT) END AS endYear,
           CASE WHEN rt >= 100 AND rt <= 300 THEN rt END AS runtimeMinutes,
           CAST(coalesce(isAdult, 0) AS TINYINT) AS isAdult,
           array_to_string(list_sort(list_distinct(list_transform(
               list_filter(list_transform(string_split(coalesce(genres, ''), ','),
                                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                           lambda x: x <> ''),
               lambda x: CASE x WHEN 'Science Fiction' THEN 'Sci-Fi' WHEN 'Noir' THEN 'Film-Noir'
                                WHEN 'Rom-Com' THEN 'Romance' ELSE x END))), ',') AS genres
    FROM basics
    WHERE titleType = 'movie'
),
rated AS (
    SELECT m.*, r.averageRating, r.numVotes
    FROM movies m LEFT JOIN title_ratings r ON m.tconst = r.tconst
    WHERE m.startYear >= 1990 AND coalesce(r.numVotes, 0) >= 1
),
people AS (
    SELECT nconst, CASE WHEN primaryName IN (SELECT t FROM tok) THEN NULL ELSE primaryName END AS name
    FROM name_basics
),
dirs AS (
    SELECT p.tconst, array_to_string(list_sort(list_distinct(list(n.name))), ', ') AS director
    FROM title_principals p JOIN people n ON p.nconst = n.nconst
    WHERE p.category = 'director' AND n.name IS NOT NULL AND p.tconst IN (SELECT tconst FROM rated)
    GROUP BY p.tconst
),
akas AS (
    SELECT titleId AS tconst,
           CASE WHEN region IN (SELECT t FROM tok) THEN NULL ELSE region END AS region,
           CASE WHEN language IN (SELECT t FROM tok) THEN NULL ELSE language END AS language
    FROM title_akas
    WHERE titleId IN (SELECT tconst FROM rated)
),
locs AS (
    SELECT tconst,
           CASE WHEN count(region) > 0 THEN array_to_string(list_sort(list_distinct(list(region))), ',') END AS regions,
           CASE WHEN count(language) > 0 THEN array_to_string(list_sort(list_distinct(list(language))), ',') END AS languages
    FROM akas GROUP BY tconst
),
wide AS (
    SELECT r.*, CASE WHEN r.genres <> '' THEN r.genres END AS packed, d.director, l.regions, l.languages
    FROM rated r LEFT JOIN dirs d ON r.tconst = d.tconst LEFT JOIN locs l ON r.tconst = l.tconst
)
SELECT tconst, primaryTitle, originalTitle, startYear, endYear,
       (startYear // 10) * 10 AS decade,
       runtimeMinutes, isAdult,
       unnest(CASE WHEN packed IS NULL THEN [NULL] ELSE string_split(packed, ',') END) AS genre,
       packed AS genres, averageRating, numVotes,
       averageRating * log10(coalesce(numVotes, 0) + 1) AS weighted_score,
       director, regions, languages
FROM wide
