WITH buttons AS (
    SELECT capture_id, n, attribute['text'] AS label,
        regexp_extract_all(attribute['bounds'], '[0-9]+') AS edges
    FROM screen_captures
    JOIN dump_elements USING (dump)
    WHERE tag = 'node' AND attribute['class'] = 'android.widget.Button'
        AND label IN ('담기', '재입고 알림') AND len(edges) = 4
        AND NOT regexp_matches(attribute['bounds'], '[0-9]{10}')
)
SELECT capture_id, row_number() OVER (PARTITION BY capture_id ORDER BY n)::INTEGER AS pos, label,
    (edges[1]::INTEGER + edges[3]::INTEGER) // 2 AS x,
    (edges[2]::INTEGER + edges[4]::INTEGER) // 2 AS y
FROM buttons
