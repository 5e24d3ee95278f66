SELECT book_id, row_no, platform,
    'https://finder.example/?isButton=false&recordsNo1=' || price_limit || array_to_string(
        list_transform([plays_games, game_specs, does_design_work, design_specs, works_outside,
            weight_limit, uses_3d_software, preferred_game_specs, screen_preference,
            min_screen_size, does_programming, programming_type],
            lambda code, place: '&recordsNo' || (place + 1) || '=' || code), '') AS url,
    EXISTS (
        SELECT 1
        FROM result_pages p
        WHERE p.book_id = s.book_id AND p.row_no = s.row_no AND lower(p.platform) = s.platform
    ) AS captured
FROM scenario_load s
WHERE status = 'ok'
