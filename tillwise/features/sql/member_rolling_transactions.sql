WITH sums AS (
    SELECT mbrshp_sid, week_end,
        coalesce(sum(if(age < 28, COLUMNS('^(transactions|.*(days|trips|spend)|units.*)$'), 0)), 0) AS "\1_4w",
        coalesce(sum(if(age < 56, COLUMNS('^(transactions|.*(days|trips|spend)|units.*)$'), 0)), 0) AS "\1_8w",
        coalesce(sum(if(age < 84, COLUMNS('^(transactions|.*(days|trips|spend)|units.*)$'), 0)), 0) AS "\1_12w",
        coalesce(sum(if(age < 182, COLUMNS('^(transactions|.*(days|trips|spend)|units.*)$'), 0)), 0) AS "\1_26w",
        coalesce(sum(if(age < 364, COLUMNS('^(transactions|.*(days|trips|spend)|units.*)$'), 0)), 0) AS "\1_52w"
    FROM (
        SELECT p.*, p.week_end - purch_dt AS age, d.* EXCLUDE (mbrshp_sid, week_end)
        FROM panel p LEFT JOIN shopping_days d ON d.mbrshp_sid = p.mbrshp_sid AND d.purch_dt <= p.week_end
    )
    GROUP BY mbrshp_sid, week_end
)
SELECT mbrshp_sid, week_end,
    COLUMNS('^transactions'), COLUMNS('^shopping_days'), COLUMNS('^trips'), COLUMNS('^spend'),
    COLUMNS('^store_spend'), COLUMNS('^units_[0-9]'), COLUMNS('^units_over_50'), COLUMNS('^fuel_trips'),
    COLUMNS('^fuel_days'), COLUMNS('^fuel_spend'), COLUMNS('^cross_shop_days'), COLUMNS('^online_trips'),
    COLUMNS('^online_spend')
FROM sums
