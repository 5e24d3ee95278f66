SELECT coalesce(seller, '') AS seller, count(*) AS n_rows,
    count(*) FILTER (landed_price IS NULL) AS n_unreadable,
    count(*) FILTER (landed_price = recorded_price) AS n_confirmed,
    count(*) FILTER (landed_price > recorded_price) AS n_dearer,
    count(*) FILTER (landed_price < recorded_price) AS n_cheaper,
    n_confirmed / nullif(count(landed_price), 0) AS confirmed_share,
    avg(landed_price - recorded_price) AS mean_gap
FROM watchlist_load w
JOIN offer_captures c ON c.url = w.url AND c.is_latest
WHERE w.status = 'ok'
GROUP BY 1
