WITH firsts AS (
    SELECT *
    FROM daily_listing
    QUALIFY row_number() OVER (PARTITION BY list_date, product_name ORDER BY row_no) = 1
)
SELECT r.row_no, r.list_date, r.product_name, r.option_price, y.option_price AS previous_price
FROM daily_listing r
JOIN firsts y
    ON y.list_date = r.list_date - 1 AND y.product_name IS NOT DISTINCT FROM r.product_name
