-- Each user's ten unrated catalogue movies with the highest penalized effect, found by pairing all users with all movies.
WITH valid AS (
    SELECT user_id, movie_id, rating
    FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
mu AS (SELECT avg(rating) AS mu FROM valid),
b_movie AS (SELECT movie_id, sum(rating - mu) / (count(*) + 5) AS b FROM valid, mu GROUP BY movie_id),
b_user AS (
    SELECT user_id, sum(rating - mu - b) / (count(*) + 5) AS b
    FROM valid CROSS JOIN mu JOIN b_movie USING (movie_id) GROUP BY user_id
),
choices AS (
    SELECT u.user_id, m.movie_id, mu.mu + m.b + u.b AS prediction,
           row_number() OVER (PARTITION BY u.user_id ORDER BY round(m.b, 6) DESC, m.movie_id) AS position
    FROM b_user u CROSS JOIN b_movie m CROSS JOIN mu
    WHERE m.movie_id IN (SELECT movie_id FROM movies)
      AND (u.user_id, m.movie_id) NOT IN (SELECT (user_id, movie_id) FROM valid)
)
SELECT user_id, position::INT AS position, movie_id, prediction FROM choices WHERE position <= 10
