WITH islands AS (
    SELECT *, list_date - row_number() OVER (PARTITION BY product_name ORDER BY list_date)::INTEGER
        AS island
    FROM variant_worklist
)
SELECT product_name,
    row_number() OVER (PARTITION BY product_name ORDER BY island)::INTEGER AS spell_no,
    min(list_date) AS first_day, max(list_date) AS last_day, count(*)::INTEGER AS n_days,
    sum(n_rows)::BIGINT AS n_rows, max(list_date) = max(max(list_date)) OVER () AS ongoing
FROM islands
GROUP BY product_name, island
