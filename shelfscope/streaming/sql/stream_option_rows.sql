SELECT list_date, product_name, option_no, capture_id, option_name, option_price, list_price,
    discount_rate, sale_price, sold_out
FROM latest_options
