WITH watched AS (
    SELECT * FROM watchlist_load WHERE status = 'ok' AND title <> ''
),
offers AS (
    SELECT title, list_sort(list(DISTINCT {'price': landed_price, 'url': url})) AS ranked
    FROM watched
    JOIN offer_captures USING (url)
    WHERE is_latest AND landed_price IS NOT NULL
    GROUP BY ALL
)
SELECT title, len(ranked) AS n_offers, ranked[1].url AS best_url, ranked[1].price AS best_price,
    ranked[2].price AS next_price, recorded_low, recorded_low - best_price AS saving
FROM offers
JOIN (SELECT title, min(recorded_price) AS recorded_low FROM watched GROUP BY ALL) USING (title)
