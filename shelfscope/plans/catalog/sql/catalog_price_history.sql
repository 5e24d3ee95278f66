WITH flagged AS (
    SELECT *, price_text IS DISTINCT FROM lag(price_text) OVER (
        PARTITION BY model_name ORDER BY captured_at, capture_id, card_pos) AS opens
    FROM kept_cards
),
numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (
        PARTITION BY model_name ORDER BY captured_at, capture_id, card_pos))::INTEGER AS version
    FROM flagged
)
SELECT model_name, version, price_text,
    TRY_CAST(regexp_extract(translate(price_text, ',원', ''),
        '^[\s\v\x85\pZ]*([0-9]{1,15})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS price,
    min(captured_at) AS valid_from,
    lead(min(captured_at)) OVER (PARTITION BY model_name ORDER BY version) AS valid_to,
    count(*) AS n_sightings
FROM numbered
GROUP BY model_name, version, price_text
