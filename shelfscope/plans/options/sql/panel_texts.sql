WITH remaining AS (
    SELECT *, regexp_full_match(text, '[\s\v\x85\pZ]*\(품절\)[\s\v\x85\pZ]*') AS is_mark,
        lag(is_mark, 1, false) OVER (PARTITION BY capture_id ORDER BY pos) AS follows_mark
    FROM screen_texts
    SEMI JOIN option_panels USING (capture_id)
    WHERE NOT regexp_matches(text, '^[0-9]+$|수량내리기|수량올리기|재입고 알림|담기|DELIVERY')
),
cleaned AS (
    SELECT capture_id, pos, if(follows_mark, '(품절) ', '') || replace(text, '*', '') AS text
    FROM remaining
    WHERE NOT is_mark
)
SELECT capture_id, text, row_number() OVER screen::INTEGER AS text_no,
    regexp_matches(regexp_extract(text, '[^\s\v\x85\pZ]+'), '[0-9],?원') AS is_price,
    lag(text) OVER screen AS text_before, lag(is_price) OVER screen AS follows_price,
    count(*) OVER (PARTITION BY capture_id) - text_no AS texts_after
FROM cleaned
WINDOW screen AS (PARTITION BY capture_id ORDER BY pos)
