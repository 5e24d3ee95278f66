WITH texts AS (
    SELECT r.book_id, r.row_no, list_transform(
        ['날짜', '상품명', '옵션 상품명', '옵션별 가격', '구분', '가격1', '할인율', '가격2'],
        lambda name: coalesce(r.cells[list_position(h.cells[3:10], name) + 2], '')) AS text
    FROM sheet_rows r
    LEFT JOIN sheet_rows h ON h.book_id = r.book_id AND h.tab = r.tab AND h.row_no = 4
    WHERE r.tab = 'listing' AND r.row_no >= 5
)
SELECT book_id, row_no,
    TRY_CAST(regexp_extract(text[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS list_date,
    text[2] AS product_name, text[3] AS option_name, text[4] AS option_price, text[5] AS kind,
    text[6] AS list_price, text[7] AS discount_rate, text[8] AS sale_price,
    CASE WHEN array_to_string(text, '') = '' THEN 'empty' WHEN list_date IS NULL THEN 'bad_date'
        ELSE 'ok' END AS status
FROM texts
