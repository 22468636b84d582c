-- Each member's most recently updated tract.
SELECT mbrshp_sid, t.tract, t.club_distance, t.rival_distance
FROM (SELECT mbrshp_sid, unnest(tracts) AS t FROM members)
QUALIFY row_number() OVER (
    PARTITION BY mbrshp_sid ORDER BY t.updated DESC, t.tract, t.club_distance, t.rival_distance) = 1
