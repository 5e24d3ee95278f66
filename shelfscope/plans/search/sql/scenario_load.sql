WITH texts AS (
    SELECT book_id, row_no, tab[4:] AS platform, list_transform(range(2, 15), lambda place:
        regexp_replace(coalesce(cells[place], ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text
    FROM sheet_rows
    WHERE tab IN ('qa_chrome', 'qa_firefox', 'qa_edge') AND row_no >= 7
),
judged AS (
    SELECT *, CASE
        WHEN array_to_string(text, '') = '' THEN 'empty'
        WHEN list_contains(text, '') THEN 'incomplete'
        WHEN regexp_full_match(text[1], '[+-]?[0-9]{1,15}(\.[0-9]+)?') AND list_bool_and(
            list_transform(text[2:], lambda code: regexp_full_match(code, '[+-]?[0-9]{1,9}')))
            THEN 'ok'
        ELSE 'bad_number' END AS status,
        if(status = 'ok', text, NULL) AS v
    FROM texts
)
SELECT book_id, row_no, platform, v[1]::DOUBLE AS price_limit,
    v[2]::INTEGER AS plays_games, v[3]::INTEGER AS game_specs,
    v[4]::INTEGER AS does_design_work, v[5]::INTEGER AS design_specs,
    v[6]::INTEGER AS works_outside, v[7]::INTEGER AS weight_limit,
    v[8]::INTEGER AS uses_3d_software, v[9]::INTEGER AS preferred_game_specs,
    v[10]::INTEGER AS screen_preference, v[11]::INTEGER AS min_screen_size,
    v[12]::INTEGER AS does_programming, v[13]::INTEGER AS programming_type, status
FROM judged
