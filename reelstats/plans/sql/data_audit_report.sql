-- The audit table of the rating log and the catalogue, one (metric, value) row per measure.
WITH half AS (SELECT unnest([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]) AS v),
metrics AS (
    SELECT 'ratings_rows' AS metric, (SELECT count(*) FROM ratings) AS value
    UNION ALL SELECT 'movies_rows', (SELECT count(*) FROM movies)
    UNION ALL SELECT 'ratings_missing', (SELECT count(*) FROM ratings
        WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR isnan(rating) OR ts IS NULL)
    UNION ALL SELECT 'movies_missing', (SELECT count(*) FROM movies
        WHERE movie_id IS NULL OR title IS NULL OR genres IS NULL)
    UNION ALL SELECT 'empty_titles', (SELECT count(*) FROM movies WHERE title = '')
    UNION ALL SELECT 'empty_genres', (SELECT count(*) FROM movies WHERE genres = '')
    UNION ALL SELECT 'distinct_movies', (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM ratings))
    UNION ALL SELECT 'distinct_users', (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings))
    UNION ALL SELECT 'distinct_catalogue_ids', (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM movies))
    UNION ALL SELECT 'distinct_id_title_pairs', (SELECT count(*) FROM (SELECT DISTINCT movie_id, title FROM movies))
    UNION ALL SELECT 'ids_with_several_titles', (SELECT count(*) FROM (
        SELECT movie_id FROM (SELECT DISTINCT movie_id, title FROM movies) GROUP BY movie_id HAVING count(*) > 1))
    UNION ALL SELECT 'ratings_off_domain', (SELECT count(*) FROM ratings
        WHERE rating IS NOT NULL AND (isnan(rating) OR rating NOT IN (SELECT v FROM half)))
    UNION ALL SELECT 'repeated_rating_rows', (SELECT count(*) FROM ratings)
        - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings))
    UNION ALL SELECT 'unknown_movie_rows', (SELECT count(*) FROM ratings r
        WHERE r.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id))
)
SELECT metric, CAST(value AS BIGINT) AS value FROM metrics
