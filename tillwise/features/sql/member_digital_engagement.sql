WITH happenings AS (
    SELECT mbrshp_sid, event_date AS happened, 'clip' AS kind FROM app_events WHERE eventtype = 'Activation'
    UNION ALL SELECT mbrshp_sid, first_send_date, if(open_total > 0, 'read', 'unread') FROM emails
    UNION ALL SELECT mbrshp_sid, first_open_date, 'open' FROM emails
    UNION ALL SELECT mbrshp_sid, purch_dt, 'redemption' FROM till_lines WHERE discount_type_cd IN ('ZPAP', 'ZCOU')
    UNION ALL SELECT mbrshp_sid, purch_dt, 'redemption' FROM payments WHERE is_coupon AND sales_pymt_amt > 0
)
SELECT mbrshp_sid, week_end,
    count(*) FILTER (kind = 'clip' AND age < 7) AS clips,
    count(*) FILTER (kind = 'clip' AND age < 28) AS clips_4w,
    count(*) FILTER (kind = 'clip' AND age < 56) AS clips_8w,
    count(*) FILTER (kind = 'clip' AND age < 84) AS clips_12w,
    count(*) FILTER (kind = 'clip' AND age < 182) AS clips_26w,
    count(*) FILTER (kind = 'clip' AND age < 364) AS clips_52w,
    avg((kind = 'read')::INT) FILTER (kind IN ('read', 'unread') AND age < 364) AS email_open_rate,
    min(age) FILTER (kind = 'clip') AS days_since_clip,
    min(age) FILTER (kind = 'open') AS days_since_open,
    min(age) FILTER (kind = 'redemption') AS days_since_redemption
FROM (
    SELECT g.*, kind, week_end - happened AS age
    FROM panel g LEFT JOIN happenings h ON h.mbrshp_sid = g.mbrshp_sid AND happened <= week_end
)
GROUP BY ALL
