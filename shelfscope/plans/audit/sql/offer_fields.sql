WITH wanted AS (
    SELECT DISTINCT unnest([price_path, shipping_path, header_path]) AS wanted FROM seller_rules
),
texts AS (
    SELECT capture_id, wanted, arg_min(text, n) AS text
    FROM offer_elements
    JOIN wanted
        ON regexp_replace(path, '\[\d+\]', '', 'g') = regexp_replace(wanted, '\[\d+\]', '', 'g')
    WHERE list_bool_and(list_transform(list_zip(split(path, '/'), split(wanted, '/')),
        lambda step: starts_with(step[1], step[2])))
    GROUP BY ALL
),
ruled AS (
    SELECT DISTINCT p.capture_id,
        coalesce(own.seller, if(h.text = shared.header_text, '*', NULL)) AS rule
    FROM offer_pages p
    LEFT JOIN seller_rules own ON own.seller = p.seller
    LEFT JOIN seller_rules shared ON shared.seller = '*'
    LEFT JOIN texts h ON h.capture_id = p.capture_id AND h.wanted = shared.header_path
)
SELECT c.capture_id, c.rule, price.text AS price_text, shipping.text AS shipping_text, CASE
    WHEN c.rule IS NULL THEN 'unsupported'
    WHEN price.text IS NULL OR shipping.text IS NULL THEN 'missing_element'
    ELSE 'ok' END AS status
FROM ruled c
LEFT JOIN seller_rules r ON r.seller = c.rule
LEFT JOIN texts price ON price.capture_id = c.capture_id AND price.wanted = r.price_path
LEFT JOIN texts shipping ON shipping.capture_id = c.capture_id AND shipping.wanted = r.shipping_path
