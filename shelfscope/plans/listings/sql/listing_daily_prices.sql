WITH days AS (
    SELECT product_name, list_date, arg_min(price, row_no) AS price, min(price) AS low,
        max(price) AS high
    FROM listing_amounts
    WHERE has_name AND list_date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT *, price - lag(price) OVER (PARTITION BY product_name ORDER BY list_date) AS change,
    min(low) OVER (PARTITION BY product_name ORDER BY list_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS week_low
FROM days
