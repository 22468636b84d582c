WITH uses AS (
    SELECT mbrshp_sid, purch_dt, discount_type_cd AS kind, reduction_amt AS worth
    FROM till_lines WHERE discount_type_cd IN ('ZPAP', 'ZCOU', 'ZCLP')
    UNION ALL SELECT mbrshp_sid, purch_dt, tender_type_cd, sales_pymt_amt FROM payments WHERE is_coupon
), aged AS (
    SELECT g.*, week_end - purch_dt AS age,
        (kind <> 'ZCLP')::INT AS redemptions, redemptions * worth AS savings,
        1 AS all_redemptions, worth AS all_savings,
        (kind IN ('PCUE', 'ZCOU'))::INT AS digital_redemptions, digital_redemptions * worth AS digital_savings
    FROM panel g LEFT JOIN uses u ON u.mbrshp_sid = g.mbrshp_sid AND purch_dt <= week_end
), sums AS (
    SELECT mbrshp_sid, week_end,
        coalesce(sum(if(age < 7, COLUMNS('^(.*(redemptions|savings))$'), 0)), 0) AS "\1",
        coalesce(sum(if(age < 28, COLUMNS('^(.*(redemptions|savings))$'), 0)), 0) AS "\1_4w",
        coalesce(sum(if(age < 56, COLUMNS('^(.*(redemptions|savings))$'), 0)), 0) AS "\1_8w",
        coalesce(sum(if(age < 84, COLUMNS('^(.*(redemptions|savings))$'), 0)), 0) AS "\1_12w",
        coalesce(sum(if(age < 182, COLUMNS('^(.*(redemptions|savings))$'), 0)), 0) AS "\1_26w",
        coalesce(sum(if(age < 364, COLUMNS('^(.*(redemptions|savings))$'), 0)), 0) AS "\1_52w"
    FROM aged GROUP BY mbrshp_sid, week_end
)
SELECT mbrshp_sid, week_end,
    COLUMNS('^redemptions'), COLUMNS('^savings'), COLUMNS('^all_redemptions'), COLUMNS('^all_savings'),
    COLUMNS('^digital_redemptions'), COLUMNS('^digital_savings')
FROM sums
