WITH patterns(pattern, expression) AS (VALUES
    ('option', '옵션'), ('pick_n', '택\d'), ('n_kinds', '\d종'), ('n_bunches', '\d송이'),
    ('choice', '선택'), ('mix_and_match', '골라담기'), ('range', '~'),
    ('best_n', 'BEST[\s\v\x85\pZ]*\d'), ('alternatives', '/')
),
found AS (
    SELECT list_date, product_name, count(*) AS n_options FROM latest_options GROUP BY ALL
)
SELECT coalesce(pattern, 'none') AS pattern, sum(n_rows)::BIGINT AS n_rows,
    count(*) AS n_product_days, count(n_options) AS n_read,
    count(*) FILTER (n_options > 1) AS n_with_variants,
    n_with_variants / nullif(n_read, 0) AS variant_share
FROM variant_worklist
LEFT JOIN found USING (list_date, product_name)
LEFT JOIN patterns ON regexp_matches(product_name, expression)
GROUP BY 1
