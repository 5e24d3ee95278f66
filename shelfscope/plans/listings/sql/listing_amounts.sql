SELECT *, coalesce(regexp_matches(product_name, '[^\s\v\x85\pZ]'), false) AS has_name,
    TRY_CAST(regexp_extract(translate(option_price, ',원', ''),
        '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS price,
    TRY_CAST(regexp_extract(translate(list_price, ',원', ''),
        '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS list_amount,
    TRY_CAST(regexp_extract(translate(sale_price, ',원', ''),
        '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS sale_amount
FROM daily_listing
