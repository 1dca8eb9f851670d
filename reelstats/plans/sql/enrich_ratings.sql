-- Every rating row with the title and genres of each matching catalogue row (null when none).
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.movie_id IS NOT DISTINCT FROM m.movie_id
