-- Per column of ratings and movies: whether any value is missing (null, or NaN in a double) and how many.
WITH r AS (
    SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id,
           count(*) FILTER (WHERE movie_id IS NULL) AS movie_id,
           count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS rating,
           count(*) FILTER (WHERE ts IS NULL) AS ts
    FROM ratings
),
m AS (
    SELECT count(*) FILTER (WHERE movie_id IS NULL) AS movie_id,
           count(*) FILTER (WHERE title IS NULL) AS title,
           count(*) FILTER (WHERE genres IS NULL) AS genres
    FROM movies
),
counts AS (
    SELECT 'ratings' AS table_name, 'user_id' AS column_name, user_id AS n FROM r
    UNION ALL SELECT 'ratings', 'movie_id', movie_id FROM r
    UNION ALL SELECT 'ratings', 'rating', rating FROM r
    UNION ALL SELECT 'ratings', 'ts', ts FROM r
    UNION ALL SELECT 'movies', 'movie_id', movie_id FROM m
    UNION ALL SELECT 'movies', 'title', title FROM m
    UNION ALL SELECT 'movies', 'genres', genres FROM m
)
SELECT table_name, column_name, n > 0 AS has_missing, n::BIGINT AS n_missing FROM counts
