SELECT row_no, list_date, product_name, option_price
FROM daily_listing r
WHERE list_date IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM daily_listing y
    WHERE y.list_date = r.list_date - 1 AND y.product_name IS NOT DISTINCT FROM r.product_name
)
