-- Each audience member's usual four-week spend and the email offer that goes with it.
SELECT mbrshp_sid, coalesce(spent, 0) * 4 / 52 * CASE WHEN tenure > 365 THEN 1 WHEN tenure >= 1 THEN 365 / tenure
    ELSE 0 END AS period_spend,
    CASE WHEN period_spend < 75 THEN '5_off_50' WHEN period_spend < 125 THEN '10_off_100'
        WHEN period_spend < 175 THEN '15_off_150' WHEN period_spend < 225 THEN '20_off_200'
        ELSE '25_off_250' END AS offer
FROM audience LEFT JOIN (
    SELECT mbrshp_sid, sum(amount) AS spent FROM till_lines
    WHERE is_merchandise AND sales_qty > 0 AND mc_cd <> 'B01010003' AND DATE '2026-02-28' - purch_dt < 364 GROUP BY 1
) USING (mbrshp_sid)
