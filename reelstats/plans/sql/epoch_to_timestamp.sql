-- Every rating row with its Unix-second time as a UTC timestamp.
SELECT user_id, movie_id, rating, ts, make_timestamp(ts * 1000000) AS rating_datetime FROM ratings
