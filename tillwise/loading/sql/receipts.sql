-- The winning header of each receipt, if its date is believable.
SELECT *, purch_dt - dayofweek(purch_dt)::INT AS week_start, purch_dt + (6 - dayofweek(purch_dt))::INT AS week_end
FROM (
    SELECT * FROM receipt_headers
    QUALIFY row_number() OVER (
        PARTITION BY purch_hdr_id
        ORDER BY extract_dt DESC, mbrshp_sid DESC, site_nbr DESC, purch_dt DESC, sales_channel_id DESC,
            tot_sales_amt DESC, tax_amt DESC, purchase_tm DESC) = 1
)
WHERE purch_dt BETWEEN DATE '2012-09-01' AND DATE '2026-02-28'
