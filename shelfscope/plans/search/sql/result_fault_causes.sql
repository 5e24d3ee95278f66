WITH same_codes AS (
    SELECT * FROM scenario_load NATURAL JOIN search_products
),
evidence AS (
    SELECT book_id, row_no, platform, product_title AS actual, if(pos <= 20, 1, 2) AS strength
    FROM scenario_matches
    UNION
    SELECT book_id, row_no, platform, product_title, 3 FROM same_codes WHERE price > price_limit
)
SELECT book_id, row_no, platform, pos, actual AS title, coalesce(
    ['misplaced', 'beyond_page', 'over_limit'][min(strength)],
    if(actual IN (SELECT product_title FROM search_products), 'not_matching', 'unknown')) AS cause
FROM result_mismatches
LEFT JOIN evidence USING (book_id, row_no, platform, actual)
WHERE kind IN ('differs', 'extra')
GROUP BY book_id, row_no, platform, pos, actual
