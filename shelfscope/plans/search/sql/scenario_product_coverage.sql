WITH complete AS (
    SELECT product_id FROM search_products WHERE COLUMNS(* EXCLUDE (product_title)) IS NOT NULL
)
SELECT product_id, count(pos) AS n_matching, count(*) FILTER (pos <= 20) AS n_shown, CASE
    WHEN product_id NOT IN (SELECT product_id FROM complete) THEN 'unsearchable'
    WHEN n_matching = 0 THEN 'untested'
    WHEN n_shown = 0 THEN 'hidden'
    ELSE 'shown' END AS status
FROM search_products
LEFT JOIN scenario_matches USING (product_id)
GROUP BY product_id
