WITH records AS (
    SELECT 'listing_cards' AS source, status FROM listing_cards
    UNION ALL SELECT 'watchlist_load', status FROM watchlist_load
    UNION ALL SELECT 'offer_fields', status FROM offer_fields
    UNION ALL SELECT 'card_sightings', status FROM card_sightings
    UNION ALL SELECT 'scenario_load', status FROM scenario_load
    UNION ALL SELECT 'screen_triage', if(well_formed, 'ok', 'malformed') FROM screen_triage
)
SELECT source, status, count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
    status NOT IN ('ok', 'kept', 'excluded') AS quarantined
FROM records
GROUP BY source, status
