SELECT DISTINCT ON (book_id, row_no, lower(platform))
    book_id, row_no, lower(platform) AS platform, capture_id
FROM result_pages
ORDER BY captured_at DESC, capture_id DESC
