SELECT book_id, row_no, price AS answer_price, capture_id, landed_price, CASE
    WHEN capture_id IS NULL THEN 'no_page'
    WHEN price = landed_price THEN 'agrees'
    WHEN price = item_price THEN 'shipping_omitted'
    ELSE 'differs' END AS finding
FROM review_outcomes
JOIN watchlist_load w USING (book_id, row_no)
LEFT JOIN offer_captures c
    ON c.url = w.url AND landed_price IS NOT NULL AND captured_at <= answered_at
WHERE outcome = 'corrected' AND w.status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY book_id, row_no ORDER BY captured_at DESC, capture_id DESC) = 1
