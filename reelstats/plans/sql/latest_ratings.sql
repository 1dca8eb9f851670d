-- Each user's latest valid rating of each movie, the highest of those at one time, and how many different ones there are.
WITH valid AS (
    SELECT DISTINCT user_id, movie_id, rating, ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)
SELECT user_id, movie_id, rating, ts, count(*) OVER (PARTITION BY user_id, movie_id) AS n_ratings
FROM valid
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
