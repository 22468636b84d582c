WITH weekly AS (
    SELECT site_nbr, week_end, sum(amount) AS sales FROM till_lines
    WHERE sales_ctgry_cd = '01' AND amount > 0 GROUP BY ALL
), earnest AS (
    SELECT a.site_nbr, a.week_end
    FROM weekly a JOIN weekly b ON a.site_nbr = b.site_nbr AND b.week_end BETWEEN a.week_end - 28 AND a.week_end
    GROUP BY ALL HAVING sum(b.sales) >= 10000
)
SELECT site_nbr, min(week_end) AS first_fuel_week
FROM (SELECT DISTINCT site_nbr FROM receipts WHERE site_nbr IS NOT NULL) LEFT JOIN earnest USING (site_nbr)
GROUP BY ALL
