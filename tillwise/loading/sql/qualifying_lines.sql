SELECT kind, week_end, count(*) AS line_count, count(DISTINCT purch_hdr_id) AS receipts,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(qty_in_units), 0)::BIGINT AS units
FROM (
    SELECT 'store' AS kind, * FROM till_lines WHERE is_store
    UNION ALL SELECT 'with_fuel', * FROM till_lines WHERE is_merchandise AND amount > 0 AND qty_in_units > 0
    UNION ALL SELECT 'purchase', * FROM till_lines WHERE is_purchase
)
GROUP BY ALL
