WITH shown AS (
    SELECT book_id, row_no, platform, pos, title
    FROM scenario_load
    JOIN latest_result_pages USING (book_id, row_no, platform)
    JOIN result_titles USING (capture_id)
    WHERE status = 'ok'
)
SELECT book_id, row_no, platform, pos, CASE
        WHEN title IS NULL THEN 'missing'
        WHEN product_id IS NULL THEN 'extra'
        WHEN title IS DISTINCT FROM product_title THEN 'differs'
        ELSE 'same' END AS kind,
    product_title AS expected, title AS actual
FROM scenario_expected_titles
FULL JOIN shown USING (book_id, row_no, platform, pos)
