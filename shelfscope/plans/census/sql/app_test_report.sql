WITH steps AS (
    SELECT run_id, col_no, min(written_at) AS first_at,
        CASE last(cell_value ORDER BY written_at, write_id)
            WHEN 'True' THEN true WHEN 'False' THEN false END AS ok
    FROM cell_writes
    WHERE tab = 'test' AND row_no = 2 AND col_no BETWEEN 4 AND 7 AND run_id IS NOT NULL
    GROUP BY run_id, col_no
)
SELECT run_id, min(first_at) AS started_at,
    max(ok) FILTER (col_no = 4) AS login_ok, max(ok) FILTER (col_no = 5) AS service_ok,
    max(ok) FILTER (col_no = 6) AS category_ok, max(ok) FILTER (col_no = 7) AS collection_ok,
    count(*) FILTER (ok) = 4 AS passed
FROM steps
GROUP BY run_id
