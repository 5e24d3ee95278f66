SELECT session_id, last_seq, declared_total, n_cards, CASE
    WHEN declared_total = 0 THEN 100
    WHEN declared_total > 0 THEN least(100, 100 * n_cards / declared_total) END AS percent_done
FROM census_coverage
JOIN (SELECT session_id, max(seq) AS last_seq FROM card_screens GROUP BY ALL) USING (session_id)
