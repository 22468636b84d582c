SELECT request_date, mbrshp_sid, week_end,
    if(length(mbrshp_nbr) < 11, lpad(mbrshp_nbr, 11, '0'), mbrshp_nbr) AS mbrshp_nbr, trips_52w, spend_52w
FROM (
    VALUES (DATE '2025-07-09', DATE '2025-07-12'), (DATE '2025-11-29', DATE '2025-11-29'),
        (DATE '2026-03-19', DATE '2026-02-28')
) requests (request_date, week_end)
JOIN member_rolling_transactions USING (week_end)
LEFT JOIN member_master USING (mbrshp_sid)
