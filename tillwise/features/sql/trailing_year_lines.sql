-- Every panel row with each line of its 52 weeks, or with nulls if there is none.
SELECT g.*, purch_hdr_id, purch_dt, site_nbr, gtin_cd, article_nbr, ah4_cd, mbr_facing_category, qty_in_units,
    amount, reduction_amt, is_store, is_trip
FROM panel g
LEFT JOIN till_lines l ON l.mbrshp_sid = g.mbrshp_sid AND purch_dt BETWEEN g.week_end - 363 AND g.week_end
