WITH sold AS (SELECT purch_hdr_id, count(*) AS n_lines, coalesce(sum(amount), 0) AS sold FROM till_lines GROUP BY 1),
paid AS (SELECT purch_hdr_id, count(*) AS n_tenders, coalesce(sum(sales_pymt_amt), 0) AS paid FROM payments GROUP BY 1)
SELECT week_end, site_nbr,
    CASE WHEN tot_sales_amt IS NULL THEN 'no_total'
        WHEN n_lines IS NULL THEN 'no_lines'
        WHEN n_tenders IS NULL THEN 'no_tenders'
        WHEN abs(sold - tot_sales_amt) > 0.01 AND abs(paid - tot_sales_amt) > 0.01 THEN 'both_differ'
        WHEN abs(sold - tot_sales_amt) > 0.01 THEN 'lines_differ'
        WHEN abs(paid - tot_sales_amt) > 0.01 THEN 'tenders_differ'
        ELSE 'balanced' END AS status,
    count(*) AS receipts, coalesce(sum(n_lines), 0) AS lines, coalesce(sum(n_tenders), 0) AS tenders,
    coalesce(sum(tot_sales_amt), 0)::DECIMAL(18, 2) AS header_sales,
    coalesce(sum(sold), 0)::DECIMAL(18, 2) AS line_sales, coalesce(sum(paid), 0)::DECIMAL(18, 2) AS tendered
FROM receipts LEFT JOIN sold USING (purch_hdr_id) LEFT JOIN paid USING (purch_hdr_id)
GROUP BY 1, 2, 3
