SELECT capture_id, text_no, text_before AS option_name, text AS price_text
FROM panel_texts
WHERE is_price AND texts_after % 2 = 1
    AND NOT follows_price AND regexp_matches(text_before, '[^\s\v\x85\pZ]')
