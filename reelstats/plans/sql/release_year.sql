-- Catalogue rows with the release year: the four characters before the title's last, when all are digits.
SELECT movie_id, title, genres,
       CASE WHEN length(title) >= 5 AND regexp_full_match(substring(title, length(title) - 4, 4), '[0-9]{4}')
            THEN CAST(substring(title, length(title) - 4, 4) AS INTEGER) END AS year_of_release
FROM movies
