WITH searches AS (
    SELECT *
    FROM screen_captures
    JOIN screen_triage USING (capture_id, stage)
    WHERE stage = 'search' AND well_formed AND regexp_matches(product_name, '[^\s\v\x85\pZ]')
),
titles AS (
    SELECT capture_id, attribute['text'] AS title,
        row_number() OVER (PARTITION BY capture_id ORDER BY n)::INTEGER AS pos
    FROM searches
    JOIN dump_elements USING (dump)
    WHERE tag = 'node' AND attribute['class'] = 'android.widget.TextView'
        AND attribute['index'] = '3' AND title <> ''
    QUALIFY contains(title, product_name)
),
matches AS (
    SELECT *
    FROM titles
    JOIN screen_buttons USING (capture_id, pos)
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY pos) = 1
)
SELECT capture_id, CASE
        WHEN pos IS NOT NULL THEN 'matched'
        WHEN capture_id IN (SELECT capture_id FROM titles) THEN 'no_button'
        ELSE 'not_found' END AS status,
    pos, title, label, x, y
FROM searches
LEFT JOIN matches USING (capture_id)
