SELECT book_id, row_no, coalesce(cells[3], '') AS title,
    TRY_CAST(regexp_extract(cells[6], '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT)
        AS recorded_price,
    coalesce(cells[7], '') AS url,
    CASE WHEN url = '' THEN 'no_url' WHEN recorded_price IS NULL THEN 'bad_price' ELSE 'ok' END
        AS status
FROM sheet_rows
WHERE tab = 'watchlist' AND row_no >= 2
