SELECT *
FROM kept_cards
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY captured_at DESC, capture_id DESC, card_pos DESC) = 1
