WITH closures AS (
    SELECT * FROM offers
    WHERE closure_priority IS NOT NULL AND experiment_id IN (SELECT experiment_id FROM last_assignments)
), per_category AS (
    SELECT mbrshp_sid, cpn_nbr, sum(qty_in_units) AS net, count(DISTINCT purch_hdr_id) AS visits
    FROM (SELECT *, unnest(closure_codes) AS code FROM closures)
    JOIN current_items c ON c.ah5_cd = code
    JOIN till_lines l ON l.article_nbr = c.article_nbr AND DATE '2026-02-28' - purch_dt < 7::BIGINT * closure_window
    GROUP BY mbrshp_sid, cpn_nbr, code
)
SELECT mbrshp_sid, cpn_nbr, coalesce(sum(net), 0) AS units, coalesce(sum(visits), 0) AS trips,
    if(bool_or(net > 0), 0, 1) AS eligible
FROM audience CROSS JOIN closures LEFT JOIN per_category USING (mbrshp_sid, cpn_nbr)
GROUP BY ALL
