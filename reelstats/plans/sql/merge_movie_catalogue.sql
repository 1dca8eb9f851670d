-- The catalogue with each delivered id's rows replaced by its latest parsed line
-- (latest arrival, then greater source, then greater line number).
WITH cut AS (
    SELECT source, line_no, line, arrived_at, instr(line, '::') AS p1 FROM movie_lines
),
rest AS (
    SELECT *, CASE WHEN p1 > 0 THEN substr(line, p1 + 2) END AS tail FROM cut
),
fields AS (
    SELECT source, line_no, line, arrived_at,
           CASE WHEN p1 > 0 THEN substr(line, 1, p1 - 1) ELSE line END AS movie_id_text,
           CASE WHEN tail IS NULL THEN ''
                WHEN instr(tail, '::') > 0 THEN substr(tail, 1, instr(tail, '::') - 1)
                ELSE tail END AS title,
           CASE WHEN tail IS NULL OR instr(tail, '::') = 0 THEN ''
                ELSE substr(tail, instr(tail, '::') + 2) END AS genres
    FROM rest
),
parsed AS (
    SELECT *, TRY_CAST(movie_id_text AS BIGINT) AS movie_id FROM fields
    WHERE line <> '' AND regexp_full_match(movie_id_text, '[+-]?[0-9]+') AND TRY_CAST(movie_id_text AS BIGINT) IS NOT NULL
),
latest AS (
    SELECT movie_id, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY arrived_at DESC, source DESC, line_no DESC) AS k
        FROM parsed
    ) WHERE k = 1
)
SELECT movie_id, title, genres, false AS is_update FROM movies
WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM latest)
UNION ALL
SELECT movie_id, title, genres, true AS is_update FROM latest
