-- The audience with every offer that has any candidate, and each row's place in its member's stable order.
SELECT mbrshp_sid, cpn_nbr, o.cpn_type, coalesce(c.trips, 0) AS trips, adjusted_trips, c.score, c.category_cd,
    popularity, backfill_eligible, tenure, past_trips, allowance, plain_ratio,
    row_number() OVER (
        PARTITION BY mbrshp_sid
        ORDER BY coalesce(c.trips, 0) DESC, mean_trips DESC, sha256(concat(experiment_id, cpn_nbr, mbrshp_sid)) DESC
    ) AS tie_break
FROM audience
CROSS JOIN planned_campaign
CROSS JOIN (
    SELECT cpn_nbr, cpn_type, round(avg(trips) FILTER (trips > 0), 6) AS mean_trips,
        round(coalesce(sum(if(cpn_type = 'article', trips, score)), 0), 6) AS popularity
    FROM offer_candidates GROUP BY cpn_nbr, cpn_type
) o
JOIN offer_backfill_eligibility USING (cpn_nbr)
LEFT JOIN offer_candidates c USING (mbrshp_sid, cpn_nbr)
LEFT JOIN slate_habits USING (mbrshp_sid, category_cd)
