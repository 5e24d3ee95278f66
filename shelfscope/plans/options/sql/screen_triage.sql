SELECT capture_id, stage, coalesce(dump IN (SELECT dump FROM dump_elements), false) AS well_formed,
    shows_cart, shows_buy
FROM screen_captures
