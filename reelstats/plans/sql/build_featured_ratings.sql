-- The featured table: valid ratings joined to the catalogue, with rating time, rounded week and release year.
WITH valid AS (
    SELECT user_id, movie_id, rating, ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
featured AS (
    SELECT v.user_id, v.movie_id, v.rating, v.ts, m.title, m.genres,
           make_timestamp(v.ts * 1000000) AS rating_datetime,
           make_timestamp((v.ts + 302400 - (((v.ts + 43200) % 604800) + 604800) % 604800) * 1000000) AS week_of_rating,
           CASE WHEN length(m.title) >= 5
                 AND regexp_full_match(substring(m.title, length(m.title) - 4, 4), '[0-9]{4}')
                THEN CAST(substring(m.title, length(m.title) - 4, 4) AS INTEGER) END AS year_of_release
    FROM valid v LEFT JOIN movies m ON v.movie_id IS NOT DISTINCT FROM m.movie_id
)
SELECT user_id, movie_id, rating, ts, title, genres, rating_datetime, week_of_rating, year_of_release FROM featured
