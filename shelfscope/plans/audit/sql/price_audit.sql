WITH judged AS (
    SELECT book_id, row_no, recorded_price, landed_price, fee_source, price, CASE
        WHEN w.status <> 'ok' THEN 'rejected'
        WHEN c.capture_id IS NULL THEN 'no_capture'
        WHEN c.status = 'unsupported' THEN 'unsupported'
        WHEN landed_price IS NULL THEN 'rejected'
        WHEN landed_price = recorded_price THEN 'confirmed'
        ELSE coalesce(outcome, 'review') END AS status
    FROM watchlist_load w
    LEFT JOIN review_outcomes USING (book_id, row_no)
    LEFT JOIN offer_captures c ON c.url = w.url AND c.is_latest
)
SELECT book_id, row_no,
    if(status = 'rejected', NULL, landed_price) AS landed_price,
    if(status = 'rejected', NULL, fee_source) AS fee_source,
    CASE status WHEN 'confirmed' THEN recorded_price WHEN 'corrected' THEN price END
        AS verified_price,
    status
FROM judged
