-- Catalogue rows kept when every filter setting is active.
SELECT tconst, genre, primaryTitle, startYear, numVotes, regions, languages
FROM movies_clean
WHERE startYear BETWEEN 1990 AND 2025
  AND coalesce(numVotes, 0) >= 10
  AND genre IN ('Drama', 'Comedy', 'Action')
  AND coalesce(isAdult, 0) = 0
  AND regexp_matches(coalesce(primaryTitle, ''), '(?i)the|er')
  AND (contains(coalesce(regions, ''), 'US') OR contains(coalesce(regions, ''), 'GB')
       OR contains(coalesce(regions, ''), 'DE'))
  AND (contains(coalesce(languages, ''), 'en') OR contains(coalesce(languages, ''), 'fr')
       OR contains(coalesce(languages, ''), 'de'))
