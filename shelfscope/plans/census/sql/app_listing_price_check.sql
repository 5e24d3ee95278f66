WITH firsts AS (
    SELECT *
    FROM listing_amounts
    QUALIFY row_number() OVER (PARTITION BY list_date, product_name ORDER BY row_no) = 1
)
SELECT shown.*,
    TRY_CAST(regexp_extract(translate(price_text, ',원', ''),
        '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS app_price,
    price AS listed_price,
    CASE
        WHEN row_no IS NULL THEN 'not_listed'
        WHEN app_price IS NULL OR price IS NULL THEN 'unreadable'
        WHEN app_price = price THEN 'same'
        ELSE 'differs'
    END AS finding
FROM (SELECT DISTINCT captured_at::DATE AS day, title, price_text FROM usable_sightings) shown
LEFT JOIN firsts ON list_date = day AND product_name = title
