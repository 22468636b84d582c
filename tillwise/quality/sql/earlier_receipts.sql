-- Receipts as two earlier builds saw them: before the newest header file, and four weeks ago.
SELECT *, purch_dt + (6 - dayofweek(purch_dt))::INT AS week_end
FROM (
    SELECT * FROM (
        SELECT 'prior' AS build, * FROM receipt_headers WHERE extract_dt < (SELECT max(extract_dt) FROM receipt_headers)
        UNION ALL SELECT 'old', * FROM receipt_headers WHERE extract_dt <= DATE '2026-02-01'
    )
    QUALIFY row_number() OVER (
        PARTITION BY build, purch_hdr_id
        ORDER BY extract_dt DESC, mbrshp_sid DESC, site_nbr DESC, purch_dt DESC, sales_channel_id DESC,
            tot_sales_amt DESC) = 1
)
WHERE purch_dt BETWEEN DATE '2012-09-01' AND DATE '2026-02-28'
