-- Catalogue rows kept by the overview's default filter settings.
SELECT * FROM movies_clean
WHERE startYear BETWEEN greatest(1990, (SELECT min(startYear) FROM movies_clean)) AND 2025
  AND coalesce(numVotes, 0) >= 0
  AND coalesce(isAdult, 0) = 0
