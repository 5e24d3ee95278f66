SELECT row_no, 0 AS option_no, * EXCLUDE (row_no)
FROM plain_listing_rows
UNION ALL
SELECT row_no, option_no, list_date, product_name, o.option_name, o.option_price, '옵션',
    o.list_price, o.discount_rate, o.sale_price
FROM daily_listing
JOIN variant_worklist USING (list_date, product_name)
JOIN latest_options o USING (list_date, product_name)
WHERE needs_lookup
