WITH before AS (SELECT * FROM earlier_receipts WHERE build = 'prior'), amounts AS (
    SELECT 'receipts' AS stage, 'now' AS baseline, tot_sales_amt AS x FROM receipts
    UNION ALL SELECT 'receipts', 'source', tot_sales_amt FROM receipt_headers
    UNION ALL SELECT 'receipts', 'prior', tot_sales_amt FROM before
    UNION ALL SELECT 'lines', 'now', extended_unit_prc_amt FROM till_lines
    UNION ALL SELECT 'lines', 'source', extended_unit_prc_amt FROM receipt_lines
    UNION ALL SELECT 'lines', 'prior', extended_unit_prc_amt
    FROM (SELECT DISTINCT * FROM receipt_lines WHERE purch_dt >= DATE '2016-01-01')
    JOIN before USING (purch_hdr_id, purch_dt)
    UNION ALL SELECT 'payments', 'now', sales_pymt_amt FROM payments
    UNION ALL SELECT 'payments', 'source', sales_pymt_amt FROM receipt_payments
    UNION ALL SELECT 'payments', 'prior', sales_pymt_amt
    FROM (SELECT DISTINCT * FROM receipt_payments) JOIN before USING (purch_hdr_id)
), figures AS (
    SELECT stage, baseline, 'rows' AS metric, count(*)::DECIMAL(18, 2) AS value FROM amounts GROUP BY ALL
    UNION ALL SELECT stage, baseline, 'amount', coalesce(sum(x), 0)::DECIMAL(18, 2) FROM amounts GROUP BY ALL
)
SELECT stage, metric, b.baseline, a.value, b.value AS baseline_value,
    abs(a.value - b.value) / nullif(abs(b.value), 0) AS drift,
    (abs(a.value - b.value) <= 0.05 * abs(b.value))::INT AS passed
FROM figures a JOIN figures b USING (stage, metric)
WHERE a.baseline = 'now' AND b.baseline <> 'now'
