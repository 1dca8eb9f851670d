-- Rows per rating value of the rating log, odd values, null and NaN included.
SELECT rating, count(*) AS n FROM ratings GROUP BY rating
