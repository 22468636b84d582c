WITH sold AS (
    SELECT site_nbr, level, code, sum(amount) AS net FROM coded_lines WHERE week_end >= DATE '2025-02-28' GROUP BY ALL
)
SELECT site_nbr, level, code, coalesce(net, 0) AS sales,
    (sales > CASE level WHEN 'ARTICLE' THEN 500 WHEN 'BRAND' THEN 200 ELSE 2000 END)::INT AS carried
FROM (SELECT DISTINCT site_nbr FROM receipts WHERE site_nbr IS NOT NULL)
CROSS JOIN (SELECT DISTINCT level, code FROM sold)
LEFT JOIN sold USING (site_nbr, level, code)
