WITH prices AS (
    SELECT url, capture_id, landed_price, min(landed_price) OVER (PARTITION BY url) AS lowest_price
    FROM offer_captures
    WHERE landed_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT book_id, row_no, recorded_price, capture_id, landed_price, lowest_price
FROM watchlist_load
JOIN prices USING (url)
WHERE status = 'ok' AND landed_price <> recorded_price
