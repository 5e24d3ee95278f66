WITH pairs AS (
    SELECT session_id, category, lag(session_id) OVER (
        PARTITION BY category ORDER BY started_at, session_id) AS previous_session_id
    FROM census_coverage
    WHERE status = 'complete' AND category IS NOT NULL
    QUALIFY previous_session_id IS NOT NULL
),
prices AS (
    SELECT session_id AS seen_in, title, first(price_text ORDER BY seq, card_pos) AS price_text
    FROM usable_sightings
    GROUP BY ALL
)
SELECT session_id, title, previous_session_id, category,
    CASE WHEN o.price_text IS NULL THEN 'added' WHEN n.price_text IS NULL THEN 'removed'
        ELSE 'repriced' END AS change,
    o.price_text AS old_price_text, n.price_text AS new_price_text
FROM (SELECT * FROM pairs JOIN prices ON seen_in = previous_session_id) o
FULL JOIN (SELECT * FROM pairs JOIN prices ON seen_in = session_id) n
    USING (session_id, title, previous_session_id, category)
WHERE o.price_text IS DISTINCT FROM n.price_text
