WITH per_site AS (
    SELECT mbrshp_sid, week_end, site_nbr, count(DISTINCT purch_hdr_id) AS site_trips,
        site_trips / sum(site_trips) OVER (PARTITION BY mbrshp_sid, week_end) AS site_share
    FROM trailing_year_lines WHERE is_trip GROUP BY mbrshp_sid, week_end, site_nbr
), best AS (
    SELECT * FROM per_site WHERE site_nbr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid, week_end ORDER BY site_trips DESC, site_nbr DESC) = 1
), chosen AS (
    SELECT mbrshp_sid, week_end, coalesce(site_nbr, club_of_frequency) AS preferred_site, site_trips, site_share
    FROM panel LEFT JOIN best USING (mbrshp_sid, week_end) LEFT JOIN member_master USING (mbrshp_sid)
)
SELECT chosen.*, CASE WHEN preferred_site IS NOT NULL THEN if(first_fuel_week <= week_end, 1, 0) END AS site_has_fuel
FROM chosen LEFT JOIN site_fuel_start ON site_nbr = preferred_site
