SELECT * FROM expanded_listing WHERE list_date = DATE '2024-03-14'
