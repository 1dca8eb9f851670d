-- Each score request's prediction: the mean plus the movie and user effects fitted on featured rows,
-- null when the movie or the user was never rated.
WITH valid AS (
    SELECT user_id, movie_id, rating, ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
featured AS (
    SELECT v.user_id, v.movie_id, v.rating, v.ts, m.title, m.genres
    FROM valid v LEFT JOIN movies m ON v.movie_id IS NOT DISTINCT FROM m.movie_id
),
mu AS (SELECT avg(rating) AS mu FROM featured),
b_movie AS (SELECT movie_id, avg(rating - mu) AS b FROM featured, mu GROUP BY movie_id),
b_user AS (
    SELECT f.user_id, avg(f.rating - mu.mu - bm.b) AS b
    FROM featured f CROSS JOIN mu JOIN b_movie bm ON f.movie_id IS NOT DISTINCT FROM bm.movie_id
    GROUP BY f.user_id
)
SELECT s.request_id, mu.mu + bm.b + bu.b AS prediction
FROM score_requests s CROSS JOIN mu
LEFT JOIN b_movie bm ON s.movie_id IS NOT DISTINCT FROM bm.movie_id
LEFT JOIN b_user bu ON s.user_id IS NOT DISTINCT FROM bu.user_id
