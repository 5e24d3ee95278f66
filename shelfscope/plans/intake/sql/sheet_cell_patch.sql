WITH winners AS (
    SELECT book_id, tab, row_no, col_no,
        last(coalesce(cell_value, '') ORDER BY written_at, write_id) AS text
    FROM cell_writes
    WHERE row_no >= 1 AND col_no >= 1
    GROUP BY ALL
),
patches AS (
    SELECT book_id, tab, row_no, map_from_entries(list((col_no::BIGINT, text))) AS patch,
        max(col_no) AS reach, count(*) AS n
    FROM winners
    GROUP BY ALL
)
SELECT book_id, tab, row_no,
    if(n IS NULL, cells, list_transform(generate_series(1, greatest(len(cells), reach)),
        lambda place: coalesce(patch[place], if(place <= len(cells), cells[place], '')))) AS cells,
    coalesce(n, 0) AS n_written
FROM sheet_rows
FULL JOIN patches USING (book_id, tab, row_no)
