WITH remaining AS (
    SELECT *, min(pos) FILTER (text = '검색 결과') OVER (PARTITION BY capture_id) AS heading
    FROM screen_texts
    JOIN screen_captures USING (capture_id)
    WHERE stage = 'search'
        AND NOT regexp_matches(text, '^[0-9]+$|수량내리기|수량올리기|\(품절\)|재입고 알림|장바구니 담기')
)
SELECT capture_id, row_number() OVER (PARTITION BY capture_id ORDER BY pos)::INTEGER AS token_no,
    pos, text
FROM remaining
WHERE pos > coalesce(heading, 0)
