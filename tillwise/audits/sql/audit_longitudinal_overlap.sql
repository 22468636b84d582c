WITH waves AS (
    SELECT cell_id, longitudinal_id, c.experiment_id, list(DISTINCT mbrshp_sid) AS roster
    FROM campaign_cells c JOIN offer_assignments USING (cell_id) WHERE longitudinal_id IS NOT NULL GROUP BY ALL
), linked AS (
    SELECT a.cell_id, a.longitudinal_id, max(b.cell_id) AS previous_cell_id, 1 + count(b.cell_id) AS touches,
        a.roster, coalesce(arg_max(b.roster, b.cell_id), []) AS previous_roster
    FROM waves a LEFT JOIN waves b ON b.longitudinal_id = a.longitudinal_id AND b.experiment_id < a.experiment_id
    GROUP BY a.cell_id, a.longitudinal_id, a.roster
)
SELECT * EXCLUDE (roster, previous_roster), len(roster) AS current_members, len(previous_roster) AS previous_members,
    len(list_intersect(roster, previous_roster)) AS kept, previous_members - kept AS dropped,
    current_members - kept AS added
FROM linked
