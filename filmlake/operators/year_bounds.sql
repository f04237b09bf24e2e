-- Bounds of the year slider.
SELECT CAST(coalesce(min(startYear), 1900) AS BIGINT) AS min_year,
       CAST(greatest(1990, coalesce(min(startYear), 1900)) AS BIGINT) AS default_start,
       CAST(2025 AS BIGINT) AS default_end
FROM movies_clean
