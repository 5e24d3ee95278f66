WITH usual AS (
    SELECT product_name, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM listing_amounts
    WHERE has_name AND price IS NOT NULL
    GROUP BY product_name
    HAVING count(*) >= 5
)
SELECT row_no, product_name, price, usual_price, if(price > usual_price, 'high', 'low') AS direction
FROM listing_amounts
JOIN usual USING (product_name)
WHERE price > 5 * usual_price OR 5 * price < usual_price
