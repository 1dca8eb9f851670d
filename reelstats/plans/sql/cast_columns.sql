-- Catalogue line fields with the id read as a 64-bit integer (an optional sign and digits), else null.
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
typed AS (
    SELECT *, CASE WHEN regexp_full_match(movie_id_text, '[+-]?[0-9]+')
                   THEN TRY_CAST(movie_id_text AS BIGINT) END AS movie_id
    FROM fields
)
SELECT source, line_no, movie_id, title, genres FROM typed
