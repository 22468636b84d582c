WITH unbought AS (
    SELECT *, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY place) AS pick,
        row_number() OVER (PARTITION BY mbrshp_sid ORDER BY all_trips DESC, category_cd) AS popularity
    FROM (SELECT *, sum(past_trips) OVER (PARTITION BY category_cd) AS all_trips FROM ranked_slate)
    WHERE past_trips = 0
), overall AS (SELECT category_cd FROM unbought GROUP BY 1 ORDER BY avg(score) DESC, 1 LIMIT 10), shared AS (
    SELECT unnest(['overall', 'personal', 'popular']) AS comparison,
        unnest([count(o.category_cd), count(*) FILTER (place <= 10), count(*) FILTER (popularity <= 10)]) AS n
    FROM unbought LEFT JOIN overall o USING (category_cd) WHERE pick <= 10 GROUP BY mbrshp_sid
)
SELECT comparison, count(*) AS member_count, median(n::DOUBLE) AS median_overlap, avg(n) AS mean_overlap
FROM shared GROUP BY 1
