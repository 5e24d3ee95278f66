WITH firsts AS (
    SELECT *
    FROM usable_sightings
    QUALIFY row_number() OVER (
        PARTITION BY session_id, title, price_text ORDER BY seq, card_pos) = 1
)
SELECT session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY seq, card_pos)::INTEGER AS card_no,
    title, price_text, if(has_badge, 'Yes', 'No') AS badge, firsts.category
FROM firsts
JOIN census_coverage USING (session_id)
QUALIFY card_no <= declared_total
