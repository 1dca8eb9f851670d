-- Catalogue rows whose title or genres is exactly the empty string.
SELECT movie_id, title, genres,
       coalesce(title = '', false) AS empty_title,
       coalesce(genres = '', false) AS empty_genres
FROM movies
WHERE title = '' OR genres = ''
