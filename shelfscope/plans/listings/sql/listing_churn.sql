WITH calendar AS (
    SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS list_date
    FROM listing_spells
)
SELECT list_date,
    count(*) FILTER (list_date BETWEEN first_day AND last_day) AS n_names,
    count(*) FILTER (list_date = first_day AND spell_no = 1) AS n_first,
    count(*) FILTER (list_date > first_day AND list_date <= last_day) AS n_continuing,
    count(*) FILTER (list_date = first_day AND spell_no > 1) AS n_relisted,
    count(*) FILTER (list_date = last_day + 1) AS n_dropped
FROM calendar
LEFT JOIN listing_spells ON list_date BETWEEN first_day AND last_day + 1
GROUP BY ALL
