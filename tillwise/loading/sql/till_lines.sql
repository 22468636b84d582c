-- Distinct lines that match a receipt, with their item and the kinds of line they are.
SELECT l.*, r.mbrshp_sid, r.site_nbr, r.sales_channel_id, r.week_end,
    i.* EXCLUDE (gtin_cd, article_nbr, mc_cd, eff_dt, exp_dt),
    CASE WHEN discount_type_cd = 'ZECM' AND sales_ctgry_cd = '03' THEN 0 ELSE extended_prc_amt END AS amount,
    l.mc_cd NOT IN ('402030190', '402030191', '203010098') AS is_merchandise,
    sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0 AS is_store,
    is_merchandise AND is_store AS is_trip,
    is_merchandise AND sales_ctgry_cd = '03' AND sales_qty > 0 AS is_purchase
FROM (SELECT DISTINCT * FROM receipt_lines) l
JOIN receipts r ON r.purch_hdr_id = l.purch_hdr_id AND r.purch_dt = l.purch_dt
LEFT JOIN items i ON i.gtin_cd = l.gtin_cd AND i.article_nbr = l.article_nbr
WHERE l.purch_dt >= DATE '2016-01-01'
