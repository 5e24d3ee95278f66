SELECT r.row_no, r.list_date, r.product_name, max(e.list_date) AS last_listed,
    (r.list_date - last_listed - 1)::INTEGER AS days_away
FROM new_since_yesterday r
JOIN (SELECT DISTINCT list_date, product_name FROM daily_listing) e
    ON e.product_name IS NOT DISTINCT FROM r.product_name AND e.list_date < r.list_date
GROUP BY r.row_no, r.list_date, r.product_name
