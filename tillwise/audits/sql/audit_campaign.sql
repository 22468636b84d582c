SELECT cell_id, mbrshp_sid, slot_nbr, cpn_nbr, cpn_type, is_backfill, score, score_rank, trips_52w, store_spend_52w,
    count(*) OVER (PARTITION BY cell_id, slot_nbr, cpn_type) / count(*) OVER (PARTITION BY cell_id, slot_nbr)
        AS type_share,
    (dense_rank() OVER (PARTITION BY cell_id ORDER BY fallbacks, mbrshp_sid) = 1)::INT AS is_example
FROM (
    SELECT *, count(*) FILTER (is_backfill = 1) OVER (PARTITION BY cell_id, mbrshp_sid) AS fallbacks
    FROM last_assignments
)
JOIN audited_placements USING (experiment_id, cell_id, mbrshp_sid)
LEFT JOIN offers USING (experiment_id, cpn_nbr)
LEFT JOIN offer_scores USING (experiment_id, cpn_nbr, mbrshp_sid)
LEFT JOIN (SELECT mbrshp_sid, score, min(place) AS score_rank FROM ranked_slate GROUP BY ALL) USING (mbrshp_sid, score)
