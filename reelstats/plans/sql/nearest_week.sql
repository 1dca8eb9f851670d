-- Every rating row with the Sunday 00:00 UTC nearest its time (Wednesday noon rounds up).
SELECT user_id, movie_id, rating, ts, make_timestamp((ts + 302400 - (((ts + 43200) % 604800) + 604800) % 604800) * 1000000) AS week_of_rating FROM ratings
