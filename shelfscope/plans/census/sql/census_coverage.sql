WITH cards AS (
    SELECT session_id, count(DISTINCT (title, price_text)) AS n FROM usable_sightings GROUP BY ALL
)
SELECT session_id, first(category ORDER BY seq) AS category,
    first(captured_at ORDER BY seq) AS started_at, count(*) AS n_screens,
    count(*) FILTER (dump IS NULL) AS n_malformed,
    last(total ORDER BY seq) FILTER (total IS NOT NULL) AS declared_total,
    coalesce(max(n), 0) AS n_cards,
    CASE WHEN declared_total IS NULL THEN 'no_total' WHEN n_cards >= declared_total THEN 'complete'
        ELSE 'short' END AS status
FROM scrolled_screens
LEFT JOIN cards USING (session_id)
GROUP BY session_id
