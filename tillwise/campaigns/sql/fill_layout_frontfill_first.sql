WITH lists AS (SELECT * FROM layout_candidates WHERE layout = 'A'), second_front AS (
    SELECT * FROM lists WHERE slot_group = 2 AND is_backfill = 0
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid ORDER BY rank) <= 3
), front AS (
    SELECT * FROM second_front
    UNION ALL
    SELECT * FROM lists ANTI JOIN second_front USING (mbrshp_sid, cpn_nbr) WHERE slot_group = 3 AND is_backfill = 0
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid ORDER BY rank) <= 7
), queues AS (
    SELECT * FROM front UNION ALL SELECT * FROM lists ANTI JOIN front USING (mbrshp_sid, cpn_nbr) WHERE is_backfill = 1
), second_group AS (
    SELECT * FROM queues WHERE slot_group = 2
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid ORDER BY is_backfill, rank) <= 3
), third_group AS (
    SELECT * FROM queues ANTI JOIN second_group USING (mbrshp_sid, cpn_nbr) WHERE slot_group = 3
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid ORDER BY is_backfill, rank) <= 7
), numbered AS (
    SELECT mbrshp_sid, layout,
        row_number() OVER (PARTITION BY mbrshp_sid, layout ORDER BY slot_group, is_backfill, rank) AS slot_nbr,
        slot_group, cpn_nbr, is_backfill
    FROM (SELECT * FROM uncontested_slots UNION ALL SELECT * FROM second_group UNION ALL SELECT * FROM third_group)
)
SELECT *,
    (count(*) FILTER (slot_nbr <= 2 AND is_backfill = 0) OVER (PARTITION BY mbrshp_sid, layout) = 2)::INT AS lead_filled
FROM numbered
