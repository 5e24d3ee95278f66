SELECT model_name,
    coalesce(c.price_text, s.price_text) AS price_text,
    coalesce(c.image_url, s.image_url) AS image_url,
    coalesce(c.detail_url, s.detail_url) AS detail_url,
    coalesce(c.spec, s.spec) AS spec,
    CASE
        WHEN s.model_name IS NULL THEN 'insert'
        WHEN c.model_name IS NULL THEN 'unseen'
        WHEN c.price_text = s.price_text AND c.image_url = s.image_url
            AND c.detail_url = s.detail_url AND c.spec = s.spec THEN 'unchanged'
        ELSE 'update'
    END AS change
FROM latest_cards c
FULL JOIN catalog_snapshot s USING (model_name)
