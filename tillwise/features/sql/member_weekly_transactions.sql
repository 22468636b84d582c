SELECT mbrshp_sid, week_end, coalesce(sum(COLUMNS('^(transactions|.*(days|trips|spend)|units.*)$')), 0) AS "\1"
FROM panel LEFT JOIN shopping_days USING (mbrshp_sid, week_end)
GROUP BY mbrshp_sid, week_end
