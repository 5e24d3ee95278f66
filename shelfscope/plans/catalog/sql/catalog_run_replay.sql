WITH captures AS (
    SELECT DISTINCT capture_id,
        time_bucket(INTERVAL 12 HOUR, captured_at, TIMESTAMP '2000-01-01 09:00') AS run_at
    FROM listing_pages
),
winners AS (
    SELECT model_name, run_at, [price_text, image_url, detail_url, spec] AS fields
    FROM kept_cards
    JOIN captures USING (capture_id)
    QUALIFY row_number() OVER (PARTITION BY model_name, run_at
        ORDER BY captured_at DESC, capture_id DESC, card_pos DESC) = 1
),
steps AS (
    SELECT run_at, fields, coalesce(
        lag(fields) OVER (PARTITION BY model_name ORDER BY run_at),
        if(s.model_name IS NULL, NULL, [price_text, image_url, detail_url, spec])) AS earlier
    FROM winners
    LEFT JOIN catalog_snapshot s USING (model_name)
),
changes AS (
    SELECT run_at, count(*) AS n_names,
        count(*) FILTER (earlier IS NULL) AS n_new,
        count(*) FILTER (fields IS NOT DISTINCT FROM earlier) AS n_same
    FROM steps
    GROUP BY ALL
),
runs AS (
    SELECT run_at, count(DISTINCT capture_id) AS n_pages,
        count(*) FILTER (status IN ('missing_element', 'bad_image')) AS n_rejected,
        count(*) FILTER (status = 'excluded') AS n_excluded
    FROM captures
    LEFT JOIN listing_cards USING (capture_id)
    GROUP BY ALL
)
SELECT runs.*,
    coalesce(n_new, 0) AS n_inserted,
    coalesce(n_names - n_new - n_same, 0) AS n_updated,
    coalesce(n_same, 0) AS n_unchanged,
    ((SELECT count(*) FROM catalog_snapshot)
        + sum(coalesce(n_new, 0)) OVER (ORDER BY run_at))::BIGINT AS catalog_size
FROM runs
LEFT JOIN changes USING (run_at)
