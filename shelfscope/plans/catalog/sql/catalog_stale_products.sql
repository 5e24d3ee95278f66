SELECT model_name, captured_at AS last_seen_at,
    (DATE '2024-03-14' - captured_at::DATE)::INTEGER AS days_unseen,
    change <> 'insert' AS was_stored
FROM catalog_sync
LEFT JOIN latest_cards USING (model_name)
WHERE captured_at IS NULL OR days_unseen >= 7
