-- Mean rating per individual genre name: a rating counts once for each distinct name in its list.
WITH valid AS (
    SELECT user_id, movie_id, rating, ts
    FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
featured AS (
    SELECT v.user_id, v.movie_id, v.rating, v.ts, m.title, m.genres,
           CASE WHEN length(m.title) >= 5
                 AND regexp_full_match(substring(m.title, length(m.title) - 4, 4), '[0-9]{4}')
                THEN CAST(substring(m.title, length(m.title) - 4, 4) AS INTEGER) END AS year_of_release
    FROM valid v LEFT JOIN movies m ON v.movie_id IS NOT DISTINCT FROM m.movie_id
),
named AS (
    SELECT DISTINCT row_id, genre, rating
    FROM (SELECT row_number() OVER () AS row_id, rating, unnest(string_split(genres, '|')) AS genre
          FROM featured WHERE genres IS NOT NULL)
)
SELECT genre, avg(rating) AS mean_rating, count(*) AS n_ratings FROM named GROUP BY genre
