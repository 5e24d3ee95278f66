SELECT s.* EXCLUDE (change), c.captured_at AS updated_at
FROM catalog_sync s
LEFT JOIN latest_cards c USING (model_name)
