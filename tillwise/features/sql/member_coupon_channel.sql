SELECT g.mbrshp_sid, g.week_end, count(DISTINCT offer_id) AS offers,
    count(DISTINCT offer_id) FILTER (discount_type_cd = 'ZPAP') AS paper_offers,
    count(DISTINCT offer_id) FILTER (discount_type_cd = 'ZCOU') AS digital_offers,
    CASE WHEN offers = 0 THEN 'no_cpns' WHEN paper_offers > 0.9 * offers THEN 'paper'
        WHEN digital_offers > 0.9 * offers THEN 'digital' ELSE 'dual' END AS cpn_channel
FROM panel g
LEFT JOIN (SELECT * FROM till_lines WHERE discount_type_cd IN ('ZPAP', 'ZCOU')) l
    ON l.mbrshp_sid = g.mbrshp_sid AND purch_dt BETWEEN g.week_end - 181 AND g.week_end
GROUP BY g.mbrshp_sid, g.week_end
