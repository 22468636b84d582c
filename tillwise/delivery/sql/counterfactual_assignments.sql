SELECT mbrshp_sid, cell_id, slot_nbr, cpn_nbr
FROM campaign_cells JOIN planned_campaign USING (experiment_id)
JOIN fill_layout_frontfill_first ON layout = construct_id
WHERE is_primary = 1 AND mbrshp_sid IN (
    SELECT mbrshp_sid FROM placements LEFT JOIN campaign_cells USING (cell_id)
    WHERE is_last AND (mailed OR force_flag IN ('in', 'out'))
)
