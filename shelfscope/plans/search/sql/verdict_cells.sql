SELECT book_id, 'check_data' AS tab, row_no, 15 AS col_no,
    if(bool_or(verdict = '불일치'), '불일치', '일치') AS cell_value
FROM result_reconciliation
GROUP BY book_id, row_no
