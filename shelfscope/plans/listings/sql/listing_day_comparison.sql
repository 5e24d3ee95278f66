WITH products AS (
    SELECT w.*, option_price
    FROM variant_worklist w
    JOIN daily_listing ON row_no = first_row_no
)
SELECT product_name, coalesce(t.n_rows, 0) AS n_rows, coalesce(y.n_rows, 0) AS n_rows_before,
    t.option_price AS price, y.option_price AS price_before,
    CASE WHEN y.n_rows IS NULL THEN 'new' WHEN t.n_rows IS NULL THEN 'dropped'
        ELSE 'continuing' END AS change
FROM (SELECT * FROM products WHERE list_date = DATE '2024-03-14') t
FULL JOIN (SELECT * FROM products WHERE list_date = DATE '2024-03-13') y USING (product_name)
