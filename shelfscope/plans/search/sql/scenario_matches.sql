SELECT book_id, row_no, platform, row_number() OVER (
        PARTITION BY book_id, row_no, platform ORDER BY price, product_id)::INTEGER AS pos,
    product_id, product_title, price,
    count(*) OVER (PARTITION BY book_id, row_no, platform) AS n_matches
FROM scenario_load
NATURAL JOIN search_products
WHERE price <= price_limit
