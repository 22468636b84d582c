WITH sold AS (
    SELECT site_nbr, date_trunc('month', purch_dt)::DATE AS month, level, code, sum(amount) AS net
    FROM coded_lines WHERE purch_dt >= DATE '2025-03-01' GROUP BY ALL
)
SELECT site_nbr, month, level, code, coalesce(net, 0) AS sales,
    (sales > CASE level WHEN 'ARTICLE' THEN 41 WHEN 'BRAND' THEN 16 ELSE 166 END)::INT AS carried
FROM (SELECT DISTINCT site_nbr FROM receipts WHERE site_nbr IS NOT NULL)
CROSS JOIN (SELECT DISTINCT month FROM sold)
CROSS JOIN (SELECT DISTINCT level, code FROM sold)
LEFT JOIN sold USING (site_nbr, month, level, code)
