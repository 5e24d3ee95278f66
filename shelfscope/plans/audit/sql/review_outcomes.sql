WITH numbers AS (
    SELECT DISTINCT *, TRY_CAST(regexp_extract(answer,
        '^[\s\v\x85\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v\x85\pZ]*$', 1)
        AS DOUBLE) AS price
    FROM review_answers
),
deciding AS (
    SELECT *
    FROM numbers
    WHERE answer = '' OR isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY book_id, row_no ORDER BY attempt) = 1
)
SELECT book_id, row_no,
    CASE WHEN attempt IS NULL THEN 'review' WHEN answer = '' THEN 'blanked' ELSE 'corrected' END
        AS outcome,
    price, attempt, answered_at, n_attempts
FROM (SELECT book_id, row_no, count(*) AS n_attempts FROM numbers GROUP BY ALL)
LEFT JOIN deciding USING (book_id, row_no)
