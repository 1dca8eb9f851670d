-- The first six rating rows ordered by user, movie, time and rating, nulls first.
SELECT user_id, movie_id, rating, ts FROM ratings
ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, ts NULLS FIRST, rating NULLS FIRST
LIMIT 6
