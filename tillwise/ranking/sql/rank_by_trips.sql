SELECT mbrshp_sid, cpn_type, row_number() OVER (PARTITION BY mbrshp_sid, cpn_type ORDER BY tie_break) AS rank,
    cpn_nbr, trips
FROM stable_pool WHERE trips > 0 QUALIFY rank <= 12
