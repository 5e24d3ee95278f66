SELECT row_no, trunc((list_amount - sale_amount) / list_amount * 100)::BIGINT AS computed_rate,
    TRY_CAST(regexp_extract(discount_rate, '^(-?[0-9]{1,9})%$', 1) AS BIGINT) AS stated_rate,
    CASE
        WHEN stated_rate IS NULL THEN 'unstated'
        WHEN stated_rate = computed_rate THEN 'same'
        WHEN abs(stated_rate - computed_rate) = 1 THEN 'rounding'
        WHEN stated_rate > computed_rate THEN 'overstated'
        ELSE 'understated'
    END AS finding
FROM listing_amounts
WHERE list_amount > 0 AND sale_amount IS NOT NULL
