-- The distinct 0, 25, 50, 75 and 100% quantiles (linear interpolation) of valid ratings.
WITH valid AS (
    SELECT rating FROM ratings
    WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
q AS (SELECT DISTINCT unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS break_point FROM valid)
SELECT (row_number() OVER (ORDER BY break_point) - 1)::INTEGER AS position, break_point FROM q
