WITH totals AS (
    SELECT dump, arg_min(attribute['text'], n) FILTER (
        tag = 'android.widget.TextView' AND contains(attribute['text'], '총')) AS caption
    FROM dump_elements
    GROUP BY dump
)
SELECT DISTINCT session_id, seq, captured_at, category, dump,
    TRY_CAST(regexp_extract(regexp_replace(caption, '[^0-9]', '', 'g'), '^[0-9]{1,9}$') AS BIGINT)
        AS total
FROM card_screens
LEFT JOIN totals ON dump = md5(body)
