WITH lists AS (
    SELECT * FROM layout_candidates WHERE layout = 'A'
    QUALIFY is_backfill = min(is_backfill) OVER (PARTITION BY mbrshp_sid, slot_group, cpn_nbr)
), second_group AS (
    SELECT * FROM lists WHERE slot_group = 2
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid ORDER BY is_backfill, rank) <= 3
), third_group AS (
    SELECT * FROM lists ANTI JOIN second_group USING (mbrshp_sid, cpn_nbr) WHERE slot_group = 3
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid ORDER BY is_backfill, rank) <= 7
)
SELECT mbrshp_sid, layout,
    row_number() OVER (PARTITION BY mbrshp_sid, layout ORDER BY slot_group, is_backfill, rank) AS slot_nbr,
    slot_group, cpn_nbr, is_backfill
FROM (SELECT * FROM uncontested_slots UNION ALL SELECT * FROM second_group UNION ALL SELECT * FROM third_group)
