SELECT list_date, product_name, count(*) AS n_rows, min(row_no) AS first_row_no,
    regexp_matches(product_name, '옵션|선택|골라담기|~|/|택\d|\d종|\d송이|BEST[\s\v\x85\pZ]*\d')
        AS needs_lookup
FROM daily_listing
WHERE list_date IS NOT NULL AND regexp_matches(product_name, '[^\s\v\x85\pZ]')
GROUP BY list_date, product_name
