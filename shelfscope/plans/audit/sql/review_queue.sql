SELECT book_id, row_no,
    ((row_number() OVER (PARTITION BY book_id ORDER BY row_no) + 9) // 10)::INTEGER AS batch_no,
    title, url, recorded_price, landed_price, landed_price - recorded_price AS gap
FROM price_audit a
JOIN watchlist_load USING (book_id, row_no)
WHERE a.status = 'review'
