SELECT capture_id, captured_at, list_date, product_name,
    list_date IS NOT NULL AND product_name IS NOT NULL AND row_number() OVER (
        PARTITION BY list_date, product_name ORDER BY captured_at DESC, capture_id DESC) = 1
        AS is_latest
FROM screen_captures
JOIN screen_triage USING (capture_id, stage, shows_cart)
WHERE well_formed AND (stage = 'buy' OR (stage = 'add' AND shows_cart))
