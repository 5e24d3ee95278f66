WITH lists AS (
    SELECT book_id, row_no, platform,
        coalesce(list(title ORDER BY pos) FILTER (pos IS NOT NULL), []) AS titles
    FROM latest_result_pages
    LEFT JOIN result_titles USING (capture_id)
    WHERE platform IN ('chrome', 'edge', 'firefox')
    GROUP BY ALL
)
SELECT book_id, row_no, a.platform AS platform_a, b.platform AS platform_b,
    len(a.titles)::INTEGER AS n_a, len(b.titles)::INTEGER AS n_b,
    list_filter(range(1, 21), lambda pos: a.titles[pos] IS DISTINCT FROM b.titles[pos])[1]::INTEGER
        AS first_difference,
    coalesce(len(list_intersect(a.titles, b.titles))
        / nullif(len(list_distinct(a.titles || b.titles)), 0), 1) AS overlap
FROM lists a
JOIN lists b USING (book_id, row_no)
WHERE a.platform < b.platform
