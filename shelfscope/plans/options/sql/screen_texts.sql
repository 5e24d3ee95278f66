SELECT capture_id, row_number() OVER (PARTITION BY capture_id ORDER BY n)::INTEGER AS pos,
    attribute['text'] AS text, regexp_matches(text, '[0-9]원') AS mentions_price
FROM screen_captures
JOIN dump_elements USING (dump)
WHERE text <> ''
