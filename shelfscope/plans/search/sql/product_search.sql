SELECT product_id, product_title, price
FROM search_products
WHERE price <= 700000.0
    AND [plays_games, game_specs, does_design_work, design_specs, works_outside, weight_limit,
        uses_3d_software, preferred_game_specs, screen_preference, min_screen_size,
        does_programming, programming_type]
        IS NOT DISTINCT FROM [0, 0, 0, 0, 1, 2, 0, 0, 1, 15, 0, 0]
