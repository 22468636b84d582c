WITH per_receipt AS (
    SELECT purch_hdr_id, purch_dt,
        bool_or(in_store AND mc_cd NOT IN ('402030190', '402030191', '203010098'))::INT AS trip,
        coalesce(sum(extended_prc_amt) FILTER (in_store AND discount_type_cd IS DISTINCT FROM 'ZECM'), 0) AS goods,
        coalesce(sum(reduction_amt) FILTER (discount_type_cd IN ('ZPAP', 'ZCOU')), 0) AS coupons
    FROM (
        SELECT DISTINCT *, sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0 AS in_store FROM receipt_lines
    )
    GROUP BY ALL
), long AS (
    SELECT build, week_end, unnest(['trips', 'spend', 'store_spend']) AS feature,
        unnest([trip, coalesce(tot_sales_amt, 0) + coalesce(coupons, 0), goods + coupons]) AS x
    FROM (SELECT * FROM earlier_receipts UNION ALL BY NAME SELECT 'new' AS build, * FROM receipts)
    LEFT JOIN per_receipt USING (purch_hdr_id, purch_dt)
    WHERE mbrshp_sid IS NOT NULL
)
SELECT feature, week_end, coalesce(sum(x) FILTER (build = 'old'), 0) AS old_value,
    coalesce(sum(x) FILTER (build = 'new'), 0) AS new_value, (new_value - old_value) / nullif(old_value, 0) AS drift,
    (20 * abs(new_value - old_value) > abs(old_value))::INT AS restated
FROM (SELECT DATE '2025-01-04' + 7 * unnest(range(57))::INT AS week_end)
CROSS JOIN (SELECT unnest(['trips', 'spend', 'store_spend']) AS feature)
LEFT JOIN long USING (week_end, feature)
GROUP BY feature, week_end
