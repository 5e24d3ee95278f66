WITH prices AS (
    SELECT model_name,
        TRY_CAST(regexp_extract(translate(old_price_text, ',원', ''),
            '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS old_price,
        TRY_CAST(regexp_extract(translate(price_text, ',원', ''),
            '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS new_price,
        (old_price - new_price) / old_price AS drop_share
    FROM catalog_delta
    WHERE change = 'update'
)
SELECT row_number() OVER (ORDER BY drop_share DESC, model_name)::INTEGER AS place, *
FROM prices
WHERE new_price < old_price
QUALIFY place <= 100
