-- The rating log followed by the score requests as unrated rows, duplicates kept.
SELECT user_id, movie_id, rating, ts FROM ratings
UNION ALL
SELECT user_id, movie_id, CAST(NULL AS DOUBLE) AS rating, ts FROM score_requests
