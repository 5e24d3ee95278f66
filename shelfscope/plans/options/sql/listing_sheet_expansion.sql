WITH added AS (
    SELECT (SELECT coalesce(max(row_no), 0) FROM daily_listing)
            + row_number() OVER (ORDER BY i.book_id, i.row_no) AS row_no,
        i.row_no AS sheet_row, i.* EXCLUDE (row_no, status)
    FROM listing_sheet_import i
    WHERE status = 'ok'
),
first_rows AS (
    SELECT *
    FROM (SELECT * FROM daily_listing UNION ALL BY NAME SELECT * FROM added)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY list_date, product_name)
),
outcomes AS (
    SELECT row_no, book_id, sheet_row, list_date, product_name, CASE
        WHEN NOT regexp_matches(product_name, '[^\s\v\x85\pZ]') THEN 'blank'
        WHEN NOT regexp_matches(
            product_name, '옵션|선택|골라담기|~|/|택\d|\d종|\d송이|BEST[\s\v\x85\pZ]*\d') THEN 'plain'
        WHEN capture_id IS NULL THEN 'no_panel'
        WHEN capture_id IN (SELECT capture_id FROM option_pairs) THEN 'expanded'
        ELSE 'no_pairs' END AS outcome
    FROM added
    LEFT JOIN (SELECT * FROM option_panels WHERE is_latest) USING (list_date, product_name)
),
given AS (
    SELECT 'plain' AS outcome, list_date, product_name, 0 AS option_no,
        replace(coalesce(option_name, ''), 'DELIVERY', '') AS option_name,
        coalesce(option_price, '') AS option_price,
        replace(coalesce(kind, ''), 'DELIVERY', '') AS kind,
        coalesce(list_price, '') AS list_price,
        coalesce(discount_rate, '') AS discount_rate,
        coalesce(sale_price, '') AS sale_price
    FROM first_rows
    UNION ALL
    SELECT 'expanded', list_date, product_name, option_no, option_name, option_price, '옵션',
        list_price, discount_rate, sale_price
    FROM latest_options
)
SELECT row_no, coalesce(option_no, 0) AS option_no, book_id, sheet_row, list_date, product_name,
    option_name, option_price, kind, list_price, discount_rate, sale_price, outcome
FROM outcomes
LEFT JOIN given USING (outcome, list_date, product_name)
