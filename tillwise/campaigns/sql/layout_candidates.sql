WITH slot_groups (layout, slot_group, cpn_type, slots, least_trips) AS (
    VALUES ('A', 1, 'category', 12, 0), ('A', 2, 'article', 12, 3), ('A', 3, 'article', 12, 0),
        ('B', 1, 'article', 6, 0), ('B', 2, 'article', 6, 0)
)
SELECT mbrshp_sid, layout, slot_group, 0 AS is_backfill, rank, cpn_nbr
FROM slot_groups JOIN rank_by_trips USING (cpn_type) WHERE rank <= slots AND trips >= least_trips
UNION ALL
SELECT mbrshp_sid, layout, slot_group, 1, rank, cpn_nbr
FROM slot_groups JOIN rank_by_popularity USING (cpn_type) WHERE rank <= 2 * slots
