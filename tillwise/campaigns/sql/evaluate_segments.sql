SELECT *, if(past_study = 1 OR (tenured = 1 AND expired = 0 AND fuel_buyer + roi_positive > 0), 1, 0) AS target
FROM (
    SELECT mbrshp_sid,
        if(mbrshp_exp_dt <= DATE '2026-02-28', 1, 0) AS expired,
        if(tenure < 150, 1, 0) AS is_new,
        on_trial::INT AS is_trial,
        if(tenure >= 150, 1, 0) AS tenured,
        if(mbrshp_nbr LIKE '061%' OR home_zip_cd IN ('00009', '00017'), 1, 0) AS is_local,
        (fuel_trips_52w > 0)::INT AS fuel_buyer,
        (basket <= 400)::INT AS small_basket,
        if(round(s, 12) >= 0.1 AND round(0.175 * s - threshold / 10 * probability, 12) >= -1, 1, 0) AS roi_positive,
        (mbrshp_sid IN (
            SELECT mbrshp_sid FROM placements JOIN campaign_cells USING (cell_id) WHERE longitudinal_id IS NOT NULL
        ))::INT AS past_study
    FROM (
        SELECT *, CASE WHEN basket < 50 THEN 50 WHEN basket < 400 THEN 100 END AS threshold,
            (1 - 3 * trips_52w / 52) * threshold * probability * 0.4 AS s
        FROM audience JOIN recent_totals USING (mbrshp_sid)
    )
)
