SELECT book_id, row_no, platform, capture_id,
    count(*) FILTER (kind <> 'extra') AS n_expected,
    count(*) FILTER (kind <> 'missing') AS n_actual,
    count(*) FILTER (kind = 'differs') AS n_mismatch,
    if(n_mismatch > 0, '불일치', '일치') AS verdict,
    if(n_expected <> n_actual, '불일치', verdict) AS strict_verdict
FROM scenario_load
LEFT JOIN latest_result_pages USING (book_id, row_no, platform)
LEFT JOIN result_places USING (book_id, row_no, platform)
WHERE status = 'ok'
GROUP BY book_id, row_no, platform, capture_id
