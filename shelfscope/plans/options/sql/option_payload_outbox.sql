WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY row_no, option_no) + 49) // 50 AS batch_no
    FROM option_expansion
)
SELECT batch_no, count(*)::INTEGER AS n_rows, min(row_no) AS first_row_no,
    max(row_no) AS last_row_no,
    to_json({'products': list({
        '날짜': list_date, '상품명': product_name, '옵션 상품명': option_name,
        '옵션별 가격': option_price, '구분': kind, '가격1': list_price, '할인율': discount_rate,
        '가격2': sale_price
    } ORDER BY row_no, option_no)})::VARCHAR AS body
FROM batched
GROUP BY batch_no
