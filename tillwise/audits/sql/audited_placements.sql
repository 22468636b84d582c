-- The last campaign's placements with behaviour capped at the panel's 99th percentile.
WITH caps AS (
    SELECT list_sort(list(COLUMNS('^(trips_52w|store_spend_.*)$')))[ceil(0.99 * count(*))::INT] AS "\1"
    FROM panel_ids JOIN recent_totals USING (mbrshp_sid)
)
SELECT p.*,
    least(coalesce(t.trips_52w, 0), caps.trips_52w) AS trips_52w,
    least(coalesce(t.store_spend_4w, 0), caps.store_spend_4w) AS store_spend_4w,
    least(coalesce(t.store_spend_12w, 0), caps.store_spend_12w) AS store_spend_12w,
    least(coalesce(t.store_spend_52w, 0), caps.store_spend_52w) AS store_spend_52w
FROM placements p LEFT JOIN recent_totals t USING (mbrshp_sid) CROSS JOIN caps
WHERE is_last
