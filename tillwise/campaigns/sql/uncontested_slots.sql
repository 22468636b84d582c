-- What the groups take that share no offers with another group: group 1 of each layout, and the universal one.
SELECT * FROM (
    SELECT * FROM layout_candidates WHERE slot_group = 1 OR layout = 'B'
    QUALIFY slot_group = 2 OR is_backfill = min(is_backfill) OVER (PARTITION BY mbrshp_sid, layout, slot_group, cpn_nbr)
)
QUALIFY row_number() OVER (PARTITION BY mbrshp_sid, layout, slot_group ORDER BY is_backfill, rank)
    <= if(layout = 'B' AND slot_group = 1, 4, 2)
