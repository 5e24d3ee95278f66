SELECT capture_id, url, lag(captured_at) OVER timeline AS previous_at, captured_at AS changed_at,
    lag(landed_price) OVER timeline AS old_price, landed_price AS new_price,
    (new_price - old_price) / nullif(old_price, 0) AS change_share
FROM offer_captures
WHERE landed_price IS NOT NULL
WINDOW timeline AS (PARTITION BY url ORDER BY captured_at, capture_id)
QUALIFY old_price <> new_price
