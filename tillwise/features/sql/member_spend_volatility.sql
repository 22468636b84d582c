SELECT mbrshp_sid, week_end, stddev_samp(spend) AS spend_stdev, stddev_samp(dates) AS days_stdev
FROM (
    SELECT b.mbrshp_sid, b.week_end, coalesce(sum(amount), 0) AS spend, count(DISTINCT purch_dt) AS dates
    FROM (SELECT *, week_end - 28 * unnest(range(13))::INT AS block_end FROM panel) b
    LEFT JOIN (SELECT mbrshp_sid, purch_dt, sum(amount) AS amount FROM till_lines WHERE is_store GROUP BY ALL) l
        ON l.mbrshp_sid = b.mbrshp_sid AND purch_dt BETWEEN block_end - 27 AND block_end
    GROUP BY b.mbrshp_sid, b.week_end, block_end
)
GROUP BY ALL
