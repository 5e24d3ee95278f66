WITH readable AS (
    SELECT *, list_filter(split(shipping_text, ' '),
        lambda word: regexp_full_match(word, '([0-9]+|[0-9]{1,3}(,[0-9]{3})+)원?'))[1] AS fee_word
    FROM offer_fields
    JOIN (SELECT DISTINCT capture_id, url FROM offer_pages) USING (capture_id)
    WHERE status = 'ok'
)
SELECT capture_id, url,
    TRY_CAST(regexp_extract(translate(price_text, ',원', ''),
        '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS item_price,
    if(contains(shipping_text, '무료') OR fee_word IS NULL, 0,
        TRY_CAST(regexp_extract(translate(fee_word, ',원', ''),
            '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT)) AS shipping_fee,
    CASE WHEN contains(shipping_text, '무료') THEN 'free' WHEN fee_word IS NULL THEN 'default'
        ELSE 'parsed' END AS fee_source,
    item_price + shipping_fee AS landed_price
FROM readable
