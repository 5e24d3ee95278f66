WITH steps AS (
    SELECT started_at::DATE AS day,
        unnest(['login', 'service', 'category', 'collection']) AS step,
        unnest([login_ok, service_ok, category_ok, collection_ok]) AS ok,
        unnest([login_ok, login_ok AND service_ok, login_ok AND service_ok AND category_ok, passed])
            AS through
    FROM app_test_report
)
SELECT day, step, count(*) AS n_runs, count(*) FILTER (ok) AS n_true,
    count(*) FILTER (NOT ok) AS n_false, count(*) FILTER (ok IS NULL) AS n_unknown,
    count(*) FILTER (through) AS n_through, n_through / n_runs AS through_share
FROM steps
GROUP BY day, step
