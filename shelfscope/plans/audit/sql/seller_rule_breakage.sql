WITH days AS (
    SELECT rule, captured_at::DATE AS day, count(*) AS n_pages,
        count(*) FILTER (status = 'missing_element') AS n_failed
    FROM offer_captures
    WHERE rule IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, sum(r.n_pages)::BIGINT AS recent_pages, sum(r.n_failed)::BIGINT AS recent_failed,
    recent_failed / recent_pages AS failure_share,
    recent_pages >= 5 AND failure_share > 0.5 AS broken
FROM days d
JOIN days r ON r.rule = d.rule AND r.day BETWEEN d.day - 2 AND d.day
GROUP BY d.rule, d.day, d.n_pages, d.n_failed
