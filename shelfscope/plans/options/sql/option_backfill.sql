WITH outcomes AS (
    SELECT r.list_date, CASE
        WHEN needs_lookup IS NULL THEN 'blank'
        WHEN NOT needs_lookup THEN 'plain'
        WHEN capture_id IS NULL THEN 'no_panel'
        WHEN capture_id IN (SELECT capture_id FROM option_pairs) THEN 'expanded'
        ELSE 'no_pairs' END AS outcome
    FROM daily_listing r
    LEFT JOIN variant_worklist USING (list_date, product_name)
    LEFT JOIN (SELECT * FROM option_panels WHERE is_latest) USING (list_date, product_name)
    WHERE r.list_date IS NOT NULL
),
sizes AS (
    SELECT list_date, count(*) AS n FROM expanded_listing GROUP BY ALL
)
SELECT list_date, count(*) AS n_listed,
    count(*) FILTER (outcome = 'blank') AS n_blank,
    count(*) FILTER (outcome = 'plain') AS n_plain,
    count(*) FILTER (outcome = 'expanded') AS n_expanded,
    count(*) FILTER (outcome = 'no_panel') AS n_no_panel,
    count(*) FILTER (outcome = 'no_pairs') AS n_no_pairs,
    coalesce(max(n), 0) AS n_written,
    100 * (n_plain + n_expanded) / nullif(n_listed - n_blank, 0) AS percent_done
FROM outcomes
LEFT JOIN sizes USING (list_date)
GROUP BY list_date
