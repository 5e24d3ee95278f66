SELECT s.* EXCLUDE (change), c.captured_at AS seen_at, c.capture_id
FROM catalog_sync s
LEFT JOIN latest_cards c USING (model_name)
