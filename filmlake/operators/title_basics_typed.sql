-- The title dump typed as declared, one row per input row.
WITH tok(t) AS (
    VALUES (''), ('\N'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
           ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'),
           ('None'), ('n/a'), ('nan'), ('null')
),
b AS (
    SELECT tconst,
           CASE WHEN titleType IN (SELECT t FROM tok) THEN NULL ELSE titleType END AS titleType,
           CASE WHEN primaryTitle IN (SELECT t FROM tok) THEN NULL ELSE primaryTitle END AS primaryTitle,
           CASE WHEN originalTitle IN (SELECT t FROM tok) THEN NULL ELSE originalTitle END AS originalTitle,
           isAdult,
           CASE WHEN startYear IN (SELECT t FROM tok) THEN NULL ELSE TRY_CAST(startYear AS DOUBLE) END AS sy,
           CASE WHEN endYear IN (SELECT t FROM tok) THEN NULL ELSE TRY_CAST(endYear AS DOUBLE) END AS ey,
           CASE WHEN runtimeMinutes IN (SELECT t FROM tok) THEN NULL ELSE TRY_CAST(runtimeMinutes AS DOUBLE) END AS runtimeMinutes,
           CASE WHEN genres IN (SELECT t FROM tok) THEN NULL ELSE genres END AS genres
    FROM title_basics
)
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult,
       CASE WHEN sy = floor(sy) THEN TRY_CAST(sy AS BIGINT) END AS startYear,
       CASE WHEN ey = floor(ey) THEN TRY_CAST(ey AS BIGINT) END AS endYear,
       runtimeMinutes, genres
FROM b
