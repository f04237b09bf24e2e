-- Missing and malformed values of the title dump's numeric-text columns.
WITH tok(t) AS (
    VALUES (''), ('\N'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'),
           ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'),
           ('None'), ('n/a'), ('nan'), ('null')
),
v AS (
    SELECT 'startYear' AS column_name, startYear AS x, true AS whole FROM title_basics
    UNION ALL SELECT 'endYear', endYear, true FROM title_basics
    UNION ALL SELECT 'runtimeMinutes', runtimeMinutes, false FROM title_basics
),
m AS (
    SELECT column_name, x, whole, (x IS NULL OR x IN (SELECT t FROM tok)) AS missing, TRY_CAST(x AS DOUBLE) AS d FROM v
)
SELECT column_name, count(*) AS checked,
       count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE NOT missing AND (d IS NULL OR (whole AND d <> floor(d)))) AS malformed
FROM m GROUP BY column_name
