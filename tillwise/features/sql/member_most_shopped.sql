SELECT mbrshp_sid, week_end, best[1] AS first_category, best[2] AS second_category
FROM panel LEFT JOIN (
    SELECT mbrshp_sid, week_end,
        list(category ORDER BY units DESC, latest DESC, sha256(concat(mbrshp_sid, week_end, category))) AS best
    FROM (
        SELECT mbrshp_sid, week_end, mbr_facing_category AS category, sum(qty_in_units) AS units,
            max(purch_dt) AS latest
        FROM trailing_year_lines WHERE mbr_facing_category IS NOT NULL GROUP BY ALL
    )
    WHERE units >= 2 GROUP BY ALL
) USING (mbrshp_sid, week_end)
