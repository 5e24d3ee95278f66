SELECT book_id, 'watchlist' AS tab, row_no, 9 AS col_no,
    coalesce(regexp_replace(verified_price::VARCHAR, '\.0$', ''), '') AS cell_value
FROM price_audit
WHERE status IN ('confirmed', 'corrected', 'blanked')
