-- Cards are cut out by pattern, which holds for markup laid out as the site writes it.
WITH pieces AS (
    SELECT capture_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (
        SELECT DISTINCT capture_id, regexp_split_to_array(
            regexp_replace(body, '(?is)<script.*?</script>|<!--.*?-->', '', 'g'), '(?i)<li\b'
        )[2:] AS parts
        FROM listing_pages
    )
),
cards AS (
    SELECT capture_id, piece,
        row_number() OVER (PARTITION BY capture_id ORDER BY piece_no)::INTEGER AS card_pos
    FROM pieces
    WHERE regexp_matches(piece, '^[^>]*\bprod_item\b')
        AND regexp_matches(piece, '^[^>]*\bprod_layer\b')
),
patterns(field, pattern) AS (VALUES
    ('name', '(?s)<p class="prod_name"><a[^>]*>(.*?)(?:</a>|$)'),
    ('price', '(?s)<p class="price_sect"><a[^>]*>(.*?)(?:</a>|$)'),
    ('info', '(?s)<div class="info"><a[^>]*>(.*?)(?:</a>|$)'),
    ('href', '<div class="thumb_image"><a href="([^"]*)"'),
    ('img', '<div class="thumb_image"><a[^>]*><(img)'),
    ('lazy', '<div class="thumb_image"><a[^>]*><img[^>]* data-original="([^"]+)"'),
    ('src', '<div class="thumb_image"><a[^>]*><img[^>]* src="([^"]+)"')
),
found AS (
    SELECT capture_id, card_pos, field, CASE WHEN regexp_matches(piece, pattern)
        THEN regexp_replace(regexp_extract(piece, pattern, 1), '<[^>]*>', '', 'g') END AS raw
    FROM cards, patterns
),
decoded AS (
    SELECT capture_id, card_pos, field,
        replace(replace(replace(replace(replace(replace(replace(raw,
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', chr(160)),
            '&#10;', chr(10)), '&amp;', '&') AS text
    FROM found
),
fields AS (
    SELECT capture_id, card_pos, map_from_entries(list((field,
        regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')))) AS f
    FROM decoded
    GROUP BY ALL
),
judged AS (
    SELECT *, coalesce(f['lazy'], f['src']) AS link, CASE
        WHEN f['name'] || f['price'] || f['info'] || f['img'] IS NULL THEN 'missing_element'
        WHEN NOT contains(link, '//') THEN 'bad_image'
        WHEN regexp_matches(f['name'], '중고|리퍼비시|재고 없음') THEN 'excluded'
        ELSE 'kept' END AS status,
        status IN ('kept', 'excluded') AS readable
    FROM fields
)
SELECT capture_id, card_pos,
    if(readable, f['name'], NULL) AS model_name,
    if(readable, f['price'], NULL) AS price_text,
    if(readable, coalesce('https://' || regexp_extract(link, '//(.*?)(?://|\?|$)', 1), 'N/A'), NULL)
        AS image_url,
    if(readable, coalesce(f['href'], 'N/A'), NULL) AS detail_url,
    if(readable, f['info'], NULL) AS spec,
    status
FROM judged
