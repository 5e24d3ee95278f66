-- The container is found by its class, which holds for markup laid out as the finder writes it.
WITH tokens AS (
    SELECT capture_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT DISTINCT capture_id, regexp_extract_all(
            regexp_extract(body, '(?s)<div class="results">(.*)', 1), '<[^>]*>[^<]*') AS parts
        FROM result_pages
    )
),
levels AS (
    SELECT *, CASE WHEN token LIKE '</%' THEN -1 WHEN regexp_matches(token, '^<(br|hr|img)\b') THEN 0
        ELSE 1 END AS step,
        sum(step) OVER (PARTITION BY capture_id ORDER BY n) AS depth
    FROM tokens
),
slotted AS (
    SELECT *, (count(*) FILTER (step >= 0 AND depth = step) OVER page)::INTEGER AS slot
    FROM levels
    WINDOW page AS (PARTITION BY capture_id ORDER BY n)
    QUALIFY min(depth) OVER page >= 0
),
slots AS (
    SELECT capture_id, slot, regexp_replace(regexp_extract_all(string_agg(token, '' ORDER BY n),
        '(?s)^<div.*?<div class="card-body"><div class="card-title[^>]*>(.*?)(?:</div>|$)', 1)[1],
        '<[^>]*>', '', 'g') AS raw
    FROM slotted
    WHERE slot BETWEEN 5 AND 24
    GROUP BY capture_id, slot
)
SELECT capture_id, row_number() OVER (PARTITION BY capture_id ORDER BY slot)::INTEGER AS pos, slot,
    trim(regexp_replace(
        replace(replace(replace(replace(replace(replace(replace(raw,
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)),
            '&#10;', chr(10)), '&amp;', '&'), '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS title
FROM slots
WHERE raw IS NOT NULL
