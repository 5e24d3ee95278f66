WITH pieces AS (
    SELECT *, list_filter(list_transform(split(price_text, '원'),
        lambda piece: regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
        lambda piece: piece <> '') AS piece
    FROM option_pairs
    JOIN option_panels USING (capture_id)
),
numbers AS (
    SELECT *, list_transform(piece, lambda text:
        TRY_CAST(regexp_extract(replace(text, ',', ''), '^[0-9]{1,15}$') AS DOUBLE)) AS number
    FROM pieces
)
SELECT capture_id, option_no, list_date, product_name, option_name, piece[1] AS option_price,
    if(len(piece) > 1, piece[2], piece[1]) AS list_price,
    trunc((number[2] - number[1]) / nullif(number[2], 0) * 100)::BIGINT || '%' AS discount_rate,
    if(len(piece) > 1, piece[1], NULL) AS sale_price,
    starts_with(option_name, '(품절) ') AS sold_out
FROM numbers
