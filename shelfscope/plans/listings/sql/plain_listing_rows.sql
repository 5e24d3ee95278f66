SELECT r.row_no, r.list_date, r.product_name,
    replace(coalesce(f.option_name, ''), 'DELIVERY', '') AS option_name,
    coalesce(f.option_price, '') AS option_price,
    replace(coalesce(f.kind, ''), 'DELIVERY', '') AS kind,
    coalesce(f.list_price, '') AS list_price,
    coalesce(f.discount_rate, '') AS discount_rate,
    coalesce(f.sale_price, '') AS sale_price
FROM daily_listing r
JOIN variant_worklist w USING (list_date, product_name)
JOIN daily_listing f ON f.row_no = w.first_row_no
WHERE NOT needs_lookup
