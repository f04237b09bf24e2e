-- Headline row of the filtered catalogue.
SELECT (SELECT count(DISTINCT tconst) FROM filtered_movies) AS movies,
       (SELECT avg(averageRating) FROM filtered_movies) AS avg_rating,
       (SELECT CAST(coalesce(sum(numVotes), 0) AS BIGINT) FROM filtered_movies) AS total_votes,
       (SELECT startYear FROM filtered_movies WHERE startYear IS NOT NULL
        GROUP BY startYear ORDER BY count(DISTINCT tconst) DESC, startYear ASC LIMIT 1) AS busiest_year
