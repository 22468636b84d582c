-- Every panel id in each of the 61 weeks.
SELECT mbrshp_sid, DATE '2025-01-04' + 7 * unnest(range(61))::INT AS week_end FROM panel_ids
