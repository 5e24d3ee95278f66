SELECT list_date, product_name, n_rows, count(capture_id) AS n_tries
FROM variant_worklist
ANTI JOIN option_prices USING (list_date, product_name)
LEFT JOIN screen_captures USING (list_date, product_name)
WHERE needs_lookup
GROUP BY ALL
