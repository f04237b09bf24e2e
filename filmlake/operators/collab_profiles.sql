-- Films, partners, most frequent partner and mean rating of every director and actor.
WITH sides AS (
    SELECT 'director' AS role, director AS name, actor AS partner, tconst FROM collab_edges
    UNION ALL
    SELECT 'actor', actor, director, tconst FROM collab_edges
),
together AS (
    SELECT role, name, partner, count(DISTINCT tconst) AS films_together FROM sides GROUP BY role, name, partner
),
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY role, name ORDER BY films_together DESC, partner) AS place,
        count(*) OVER (PARTITION BY role, name) AS partners
    FROM together
),
scores AS (
    SELECT tconst, avg(averageRating) AS rating FROM title_ratings GROUP BY tconst
),
films AS (
    SELECT role, name, count(*) AS films, avg(rating) AS avg_rating
    FROM (SELECT DISTINCT role, name, tconst FROM sides) LEFT JOIN scores USING (tconst)
    GROUP BY role, name
)
SELECT role, name, films, partners, partner AS top_partner, films_together, avg_rating
FROM placed JOIN films USING (role, name)
WHERE place = 1
