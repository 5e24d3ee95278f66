WITH cards AS (
    SELECT session_id, seq,
        row_number() OVER (PARTITION BY session_id, seq ORDER BY n)::INTEGER AS card_pos,
        regexp_replace(replace(replace(attribute['content-desc'], '담기', ''), 'DELIVERY', ''),
            '^[\x00- ]+|[\x00- ]+$', '', 'g') AS text,
        split(text, ' ') AS words,
        list_position(list_transform(words, lambda word: contains(word, '원')), true) AS price_at,
        CASE WHEN price_at IS NULL THEN 'no_price' WHEN len(words) = 1 THEN 'only_price'
            ELSE 'ok' END AS status
    FROM scrolled_screens
    JOIN dump_elements USING (dump)
    WHERE tag = 'android.view.View' AND regexp_matches(attribute['content-desc'], '담기|DELIVERY')
)
SELECT session_id, seq, card_pos,
    if(status = 'ok', regexp_replace(coalesce(array_to_string(words[:price_at - 1], ' '), ''),
        '[\x00- ]+$', ''), NULL) AS title,
    if(status = 'ok', words[price_at], NULL) AS price_text,
    contains(text, 'BADGE') AS has_badge, status
FROM cards
