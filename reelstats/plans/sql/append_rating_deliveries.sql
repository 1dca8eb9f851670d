-- The rating log unchanged, followed by every delivered rating line that passes the parse rule.
WITH split AS (
    SELECT source, line_no, line, arrived_at,
           trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS trimmed
    FROM rating_lines
),
fields AS (
    SELECT *, string_split(trimmed, '::') AS parts FROM split
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(parts[1], '-?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(parts[2], '-?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS movie_id,
           CASE WHEN regexp_full_match(parts[3], '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(parts[3] AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(parts[4], '-?[0-9]+') THEN TRY_CAST(parts[4] AS BIGINT) END AS ts
    FROM fields
),
checked AS (
    SELECT *,
           CASE WHEN trimmed = '' THEN 'blank'
                WHEN len(parts) <> 4 THEN 'field_count'
                WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'bad_number'
                WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating_domain'
                WHEN ts > CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) THEN 'future_ts'
           END AS reason
    FROM typed
)
SELECT user_id, movie_id, rating, ts FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts FROM checked WHERE reason IS NULL
