WITH compared AS (
    SELECT l.purch_hdr_id IS NULL AS is_missing,
        unnest(['purch_dt', 'article_nbr', 'discount_type_cd', 'sales_qty', 'extended_prc_amt']) AS column_name,
        unnest([
            c.purch_dt IS DISTINCT FROM l.purch_dt,
            c.article_nbr IS DISTINCT FROM l.article_nbr,
            c.discount_type_cd IS DISTINCT FROM l.discount_type_cd,
            coalesce(2 * abs(c.sales_qty - l.sales_qty) > 0.005 * abs(c.sales_qty + l.sales_qty),
                c.sales_qty IS DISTINCT FROM l.sales_qty),
            coalesce(2 * abs(c.extended_prc_amt - l.amount) > 0.005 * abs(c.extended_prc_amt + l.amount),
                c.extended_prc_amt IS DISTINCT FROM l.amount)
        ]) AS differs
    FROM (SELECT DISTINCT * FROM receipt_lines) c
    LEFT JOIN till_lines l ON l.purch_hdr_id = c.purch_hdr_id AND l.purch_dtl_id = c.purch_dtl_id
)
SELECT column_name, count(*) AS pairs, count(*) FILTER (is_missing) AS missing_rows,
    count(*) FILTER (differs) AS mismatches
FROM compared GROUP BY ALL
