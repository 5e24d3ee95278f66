SELECT c.* EXCLUDE (status), p.captured_at
FROM listing_cards c
JOIN (SELECT DISTINCT capture_id, captured_at FROM listing_pages) p USING (capture_id)
WHERE status = 'kept'
