SELECT n.*,
    CASE WHEN change = 'update' THEN concat_ws(',',
        if(n.price_text IS DISTINCT FROM s.price_text, 'price_text', NULL),
        if(n.image_url IS DISTINCT FROM s.image_url, 'image_url', NULL),
        if(n.detail_url IS DISTINCT FROM s.detail_url, 'detail_url', NULL),
        if(n.spec IS DISTINCT FROM s.spec, 'spec', NULL)
    ) END AS changed_fields,
    s.price_text AS old_price_text
FROM catalog_sync n
LEFT JOIN catalog_snapshot s USING (model_name)
WHERE change IN ('insert', 'update')
