-- Distinct movies and users of the rating log (null counts as one value) and its row count.
SELECT (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM ratings)) AS n_movies,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings)) AS n_users,
       (SELECT count(*) FROM ratings) AS n_rows
