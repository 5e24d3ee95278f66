WITH amounts AS (
    SELECT list_date, product_name, sold_out,
        TRY_CAST(regexp_extract(translate(option_price, ',원', ''),
            '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS amount
    FROM latest_options
)
SELECT w.list_date, w.product_name, count(*) AS n_options, min(amount) AS min_price,
    max(amount) AS max_price, min(amount) FILTER (NOT sold_out) AS min_available,
    l.price AS listed_price,
    CASE
        WHEN bool_and(sold_out) THEN 'sold_out'
        WHEN min_available > l.price THEN 'dearer'
        WHEN min_available <= l.price THEN 'ok'
        ELSE 'unknown'
    END AS finding
FROM variant_worklist w
JOIN amounts USING (list_date, product_name)
JOIN listing_amounts l ON l.row_no = w.first_row_no
WHERE needs_lookup
GROUP BY w.list_date, w.product_name, l.price
