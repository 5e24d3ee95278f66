WITH RECURSIVE mentions AS (
    SELECT model_name, detail_url FROM catalog_snapshot WHERE model_name <> ''
    UNION
    SELECT model_name, detail_url FROM kept_cards WHERE model_name <> ''
),
ties AS (
    SELECT model_name AS one, min(model_name) OVER (PARTITION BY detail_url) AS other
    FROM mentions
    WHERE detail_url NOT IN ('', 'N/A')
),
links AS (
    SELECT one, other FROM ties UNION SELECT other, one FROM ties
),
reach(model_name, origin) AS (
    SELECT model_name, model_name FROM mentions
    UNION
    SELECT other, origin FROM reach JOIN links ON model_name = one WHERE origin < other
)
SELECT model_name, min(origin) AS cluster_name,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY model_name
