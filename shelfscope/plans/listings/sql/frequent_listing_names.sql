SELECT product_name, count(*) AS n_estimate
FROM listing_amounts
WHERE has_name
GROUP BY product_name
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
