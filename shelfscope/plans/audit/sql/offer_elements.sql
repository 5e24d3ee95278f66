-- Every element under an id on a seller page, with its path and text. Elements that can have
-- content are taken to be closed, or to end with the page.
WITH RECURSIVE tokens AS (
    SELECT capture_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT DISTINCT capture_id, regexp_extract_all(
            regexp_replace(body, '(?is)<script.*?</script>|<!--.*?-->', '', 'g'),
            '</?[a-zA-Z][^>]*>[^<]*') AS parts
        FROM offer_pages
    )
),
steps AS (
    SELECT *, lower(regexp_extract(token, '^</?(\w+)', 1)) AS tag, CASE
        WHEN token LIKE '</%' THEN -1
        WHEN tag IN ('br', 'hr', 'img', 'meta', 'input', 'link') THEN 0
        ELSE 1 END AS step
    FROM tokens
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY capture_id ORDER BY n) + (step < 1)::INTEGER AS depth
    FROM steps
),
spans AS (
    SELECT *, lead(n, 1, 1000000000) OVER (PARTITION BY capture_id, depth ORDER BY n) AS until
    FROM levels
    QUALIFY step >= 0
),
children AS MATERIALIZED (
    SELECT c.*, p.n AS parent, row_number() OVER (
        PARTITION BY c.capture_id, p.n, c.tag ORDER BY c.n) AS place
    FROM spans c
    ASOF JOIN spans p ON c.capture_id = p.capture_id AND c.depth = p.depth + 1 AND c.n > p.n
),
paths(capture_id, n, until, path) AS (
    SELECT capture_id, n, until,
        '//*[@id="' || regexp_extract(token, '^[^>]* id="([^"]*)"', 1) || '"]'
    FROM spans
    WHERE regexp_matches(token, '^[^>]* id="')
    UNION ALL
    SELECT c.capture_id, c.n, c.until, p.path || '/' || c.tag || '[' || c.place || ']'
    FROM paths p
    JOIN children c ON c.capture_id = p.capture_id AND c.parent = p.n
),
contents AS (
    SELECT p.capture_id, p.n, p.path,
        string_agg(regexp_replace(t.token, '^<[^>]*>', ''), '' ORDER BY t.n) AS raw
    FROM paths p
    JOIN tokens t ON t.capture_id = p.capture_id AND t.n >= p.n AND t.n < p.until
    GROUP BY ALL
)
SELECT capture_id, n, path, trim(regexp_replace(
    replace(replace(replace(replace(replace(replace(replace(raw,
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)),
        '&#10;', chr(10)), '&amp;', '&'), '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS text
FROM contents
