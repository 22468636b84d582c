SELECT mbrshp_sid, cpn_type,
    row_number() OVER (PARTITION BY mbrshp_sid, cpn_type ORDER BY popularity DESC, tie_break) AS rank,
    cpn_nbr, popularity
FROM stable_pool WHERE cpn_type IN ('article', 'category') AND backfill_eligible = 1 QUALIFY rank <= 24
