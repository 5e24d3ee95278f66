WITH captures AS (
    SELECT DISTINCT capture_id, book_id, row_no, lower(platform) AS platform FROM result_pages
),
expected AS (
    SELECT book_id, row_no, platform, list(product_title ORDER BY pos) AS wanted
    FROM scenario_expected_titles
    GROUP BY ALL
)
SELECT capture_id, book_id, row_no, platform,
    count(*) FILTER (pos <= len(wanted) AND title IS DISTINCT FROM wanted[pos]) AS n_mismatch,
    if(n_mismatch > 0, '불일치', '일치') AS verdict,
    if(count(pos) <> coalesce(max(len(wanted)), 0), '불일치', verdict) AS strict_verdict
FROM captures
JOIN scenario_load USING (book_id, row_no, platform)
LEFT JOIN expected USING (book_id, row_no, platform)
LEFT JOIN result_titles USING (capture_id)
WHERE status = 'ok'
GROUP BY capture_id, book_id, row_no, platform
