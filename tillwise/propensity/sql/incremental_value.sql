WITH rates AS (
    SELECT decile, avg(shopped) FILTER (mailed) / nullif(avg(shopped) FILTER (NOT mailed), 0) AS ratio
    FROM (
        SELECT decile, mailed, (EXISTS (
            SELECT 1 FROM shopping_days d
            WHERE d.mbrshp_sid = p.mbrshp_sid AND trips > 0 AND purch_dt BETWEEN inhome_date AND inhome_date + 20
        ))::INT AS shopped
        FROM placements p JOIN campaigns USING (experiment_id) JOIN member_master USING (mbrshp_sid)
        WHERE inhome_date <= DATE '2026-02-08'
    )
    GROUP BY decile
)
SELECT mbrshp_sid, decile,
    if(tenure BETWEEN 0 AND 365, ceil(trips_52w * 365 / greatest(tenure, 1)), trips_52w)::BIGINT AS yearly_trips,
    greatest(1 - 3 * yearly_trips / 52, 0) AS extra_trips,
    extra_trips * probability * basket AS extra_spend,
    basket * coalesce(ratio, 1) AS scaled_spend
FROM audience JOIN recent_totals USING (mbrshp_sid) LEFT JOIN rates USING (decile)
WHERE probability > 0.10 AND probability < 0.95
