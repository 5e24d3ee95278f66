WITH site AS (
    SELECT product_title AS name, count(*) AS n, min(price) AS min_price, max(price) AS max_price
    FROM search_products
    WHERE product_title IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(name, model_name) AS name, coalesce(n, 0) AS n_products, min_price, max_price,
    TRY_CAST(regexp_extract(translate(price_text, ',원', ''),
        '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS catalog_price,
    CASE
        WHEN n IS NULL THEN 'only_catalog'
        WHEN model_name IS NULL THEN 'only_search'
        WHEN catalog_price IS NULL OR min_price IS NULL THEN 'no_price'
        WHEN min_price = catalog_price AND max_price = catalog_price THEN 'same'
        ELSE 'differs'
    END AS status
FROM site
FULL JOIN catalog_snapshot ON name = model_name
