WITH memberships AS (
    SELECT session_id, title, badge, unnest(['category', 'department', 'all']) AS level,
        unnest([coalesce(category, ''), split(coalesce(category, ''), ' > ')[1], '']) AS name
    FROM card_census
)
SELECT level, name, count(*) AS n_cards, count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT title) AS n_titles, count(*) FILTER (badge = 'Yes') / count(*) AS badge_share
FROM memberships
GROUP BY ALL
