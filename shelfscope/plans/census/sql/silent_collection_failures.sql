SELECT run_id, coalesce(status, 'no_screens') AS reason, declared_total, n_cards,
    if(status = 'short', declared_total - n_cards, NULL) AS shortfall
FROM app_test_report
LEFT JOIN census_coverage ON session_id = run_id
WHERE collection_ok AND status IS DISTINCT FROM 'complete'
