SELECT *
FROM option_prices
WHERE capture_id IN (SELECT capture_id FROM option_panels WHERE is_latest)
