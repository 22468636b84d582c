SELECT purch_hdr_id, purch_dtl_id, purch_dt, week_end, mbrshp_sid, site_nbr, sales_channel_id, article_nbr, ah5_cd, amount
FROM till_lines
