WITH lists AS (
    SELECT model_name, list_filter(
        list_transform(split(spec, ' / '),
            lambda part: regexp_replace(part, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
        lambda part: part <> '') AS parts
    FROM catalog_sync
),
parts AS (
    SELECT model_name, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part FROM lists
),
words AS (
    SELECT *, regexp_extract(part, '[^\s\v\x85\pZ]+$') AS word,
        regexp_full_match(word, '\d{1,15}(\.\d+)?\pL+') AS is_measure
    FROM parts
)
SELECT model_name, part_no,
    if(is_measure, regexp_replace(part, '[\s\v\x85\pZ]*[^\s\v\x85\pZ]+$', ''), part) AS label,
    CASE WHEN is_measure THEN regexp_extract(word, '^[\d.]+')::DOUBLE END AS quantity,
    CASE WHEN is_measure THEN regexp_extract(word, '\pL+$') END AS unit
FROM words
