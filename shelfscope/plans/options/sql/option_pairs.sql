SELECT capture_id,
    row_number() OVER (PARTITION BY capture_id ORDER BY text_no)::INTEGER AS option_no,
    text_before AS option_name, text AS price_text,
    if(count(*) OVER (PARTITION BY capture_id) > 1, '옵션', '') AS group_kind
FROM panel_texts
WHERE is_price AND text_no > 1 AND texts_after % 2 = 0
