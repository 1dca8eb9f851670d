-- The user effect: per user, the mean of rating minus the overall mean and the movie effect.
WITH valid AS (
    SELECT user_id, movie_id, rating, ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
featured AS (
    SELECT v.user_id, v.movie_id, v.rating, v.ts, m.title, m.genres,
           CASE WHEN length(m.title) >= 5
                 AND regexp_full_match(substring(m.title, length(m.title) - 4, 4), '[0-9]{4}')
                THEN CAST(substring(m.title, length(m.title) - 4, 4) AS INTEGER) END AS year_of_release
    FROM valid v LEFT JOIN movies m ON v.movie_id IS NOT DISTINCT FROM m.movie_id
),
mu AS (SELECT avg(rating) AS mu FROM featured),
b_movie AS (SELECT movie_id, avg(rating - mu) AS b FROM featured, mu GROUP BY movie_id)
SELECT f.user_id, avg(f.rating - mu.mu - b.b) AS effect, count(*) AS n_ratings
FROM featured f CROSS JOIN mu JOIN b_movie b ON f.movie_id IS NOT DISTINCT FROM b.movie_id
GROUP BY f.user_id
