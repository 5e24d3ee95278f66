-- The elements of each well-formed dump, by the digest of its body. Dumps are taken to consist of
-- a declaration and tags with double-quoted attributes, as the device writes them.
WITH dumps AS (
    SELECT body FROM option_screens UNION SELECT body FROM card_screens
),
tokens AS (
    SELECT dump, unnest(parts) AS token, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT md5(body) AS dump, regexp_extract_all(body, '<[^?](?:[^">]|"[^"]*")*>') AS parts
        FROM dumps
        WHERE regexp_full_match(body, '(<\?xml[^>]*\?>)?(\s*<[\w.]+(\s+[\w-]+='
            || '"([^<&"]|&(lt|gt|amp|quot|apos|#\d+);)*")*\s*/?>|\s*</[\w.]+>)+\s*')
    )
),
levels AS (
    SELECT *, regexp_extract(token, '^</?([\w.]+)', 1) AS tag,
        CASE WHEN token LIKE '</%' THEN -1 WHEN token LIKE '%/>' THEN 0 ELSE 1 END AS step,
        sum(step) OVER (PARTITION BY dump ORDER BY n) + (step < 1)::INTEGER AS depth
    FROM tokens
),
sound AS (
    SELECT dump
    FROM (SELECT *, lag(tag) OVER (PARTITION BY dump, depth ORDER BY n) AS opener FROM levels)
    GROUP BY dump
    HAVING sum(step) = 0 AND count(*) FILTER (depth <= 1 AND step >= 0) = 1
        AND bool_and(step >= 0 OR tag IS NOT DISTINCT FROM opener)
)
SELECT dump, n, tag, map(
    regexp_extract_all(token, '([\w-]+)="([^"]*)"', 1),
    list_transform(regexp_extract_all(token, '([\w-]+)="([^"]*)"', 2), lambda raw:
        replace(replace(replace(replace(replace(replace(replace(raw,
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)),
            '&#10;', chr(10)), '&amp;', '&'))) AS attribute
FROM levels
SEMI JOIN sound USING (dump)
WHERE step >= 0
