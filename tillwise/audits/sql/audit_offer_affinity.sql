WITH bought AS (
    SELECT mbrshp_sid, cpn_nbr, trips, adjusted_trips,
        row_number() OVER (PARTITION BY mbrshp_sid ORDER BY round(adjusted_trips, 6) DESC, cpn_nbr)::INT
            AS affinity_rank
    FROM campaign_affinity SEMI JOIN last_assignments USING (experiment_id, mbrshp_sid)
), given AS (
    SELECT mbrshp_sid, cpn_nbr, min(slot_nbr) AS first_slot, min(is_backfill) AS is_backfill
    FROM last_assignments WHERE cpn_nbr IS NOT NULL GROUP BY ALL
)
SELECT * FROM bought FULL JOIN given USING (mbrshp_sid, cpn_nbr)
