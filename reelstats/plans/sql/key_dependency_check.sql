-- Movie ids with more than one distinct title (null is a title), with the id and pair counts.
WITH pairs AS (SELECT DISTINCT movie_id, title FROM movies),
per_id AS (SELECT movie_id, count(*) AS n_titles FROM pairs GROUP BY movie_id),
totals AS (SELECT count(*) AS n_ids, sum(n_titles)::BIGINT AS n_pairs FROM per_id)
SELECT p.movie_id, p.n_titles, t.n_ids, t.n_pairs FROM per_id p, totals t WHERE p.n_titles > 1
