SELECT p.*, f.rule, f.status, l.item_price, l.fee_source, l.landed_price,
    row_number() OVER (PARTITION BY p.url ORDER BY captured_at DESC, capture_id DESC) = 1
        AS is_latest
FROM (SELECT DISTINCT capture_id, captured_at, url, seller FROM offer_pages) p
JOIN offer_fields f USING (capture_id)
LEFT JOIN offer_landed_prices l USING (capture_id)
