-- The slate with what the hook and stretch test needs; a row stretches if lambda x allowance covers its ratio.
SELECT s.*, 5 * (1 - pow(least(greatest(probability, 0), 0.95), 0.2)) AS allowance,
    past_trips / nullif(avg(past_trips) FILTER (past_trips < 100) OVER w, 0) AS plain_ratio,
    past_trips / avg(past_trips) FILTER (past_trips BETWEEN 1 AND 99) OVER w AS buyer_ratio
FROM cf_baseline_slate s JOIN member_master USING (mbrshp_sid)
WINDOW w AS (PARTITION BY category_cd)
