WITH saved AS (
    SELECT mbrshp_sid, purch_dt, (0.2 * if(discount_type_cd = 'ZPAP', reduction_amt, amount))::DECIMAL(18, 4) AS x
    FROM till_lines
    WHERE is_merchandise AND sales_ctgry_cd = '03' AND sales_channel_id IN ('10', '30', '40')
        AND mc_cd NOT IN ('A01010001', 'B01010003', 'Z01010237')
    UNION ALL SELECT mbrshp_sid, purch_dt, reduction_amt FROM till_lines
    WHERE discount_type_cd IN ('ZPAP', 'ZCOU', 'ZCLP') AND voided_flag IS NULL
    UNION ALL SELECT mbrshp_sid, purch_dt, sales_pymt_amt FROM payments WHERE is_coupon AND mbrshp_sid = receipt_member
    UNION ALL SELECT l.mbrshp_sid, purch_dt, 0.1 * sales_qty * if(rwds_mbr_ind IN ('E', 'P'), 1, 0)
    FROM till_lines l ASOF JOIN membership_versions v ON v.mbrshp_sid = l.mbrshp_sid AND purch_dt >= eff_dt
    WHERE mc_cd = 'A01010001' AND sales_uom = 'GLL'
    UNION ALL SELECT mbrshp_sid, issue_dt, amount FROM issued_awards
)
SELECT g.mbrshp_sid, week_end,
    coalesce(sum(x) FILTER (week_end - purch_dt < 7), 0) AS total_savings,
    coalesce(sum(x) FILTER (week_end - purch_dt < 28), 0) AS total_savings_4w,
    coalesce(sum(x) FILTER (week_end - purch_dt < 56), 0) AS total_savings_8w,
    coalesce(sum(x) FILTER (week_end - purch_dt < 84), 0) AS total_savings_12w,
    coalesce(sum(x) FILTER (week_end - purch_dt < 182), 0) AS total_savings_26w,
    coalesce(sum(x) FILTER (week_end - purch_dt < 364), 0) AS total_savings_52w
FROM panel g LEFT JOIN saved s ON s.mbrshp_sid = g.mbrshp_sid AND purch_dt <= week_end
GROUP BY g.mbrshp_sid, week_end
