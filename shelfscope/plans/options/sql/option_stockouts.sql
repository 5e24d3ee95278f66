WITH observations AS (
    SELECT product_name, regexp_replace(option_name, '^\(품절\) ', '') AS variant, list_date,
        arg_min(sold_out, option_no) AS sold_out
    FROM latest_options
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(sold_out) OVER days AS was_out,
        count(*) FILTER (NOT sold_out) OVER days AS stretch
    FROM observations
    WINDOW days AS (PARTITION BY product_name, variant ORDER BY list_date)
),
stretches AS (
    SELECT *, count(*) FILTER (sold_out) OVER (PARTITION BY product_name, variant, stretch) AS n_out
    FROM steps
)
SELECT product_name, variant, count(*) AS days_seen, count(*) FILTER (sold_out) AS days_sold_out,
    count(*) FILTER (was_out AND NOT sold_out) AS n_restocks, max(n_out) AS longest_out,
    arg_max(sold_out, list_date) AS sold_out_now
FROM stretches
GROUP BY ALL
