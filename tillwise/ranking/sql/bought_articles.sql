-- Each member's article offers on what they buy, in order.
SELECT mbrshp_sid, cpn_nbr,
    row_number() OVER (PARTITION BY mbrshp_sid ORDER BY round(adjusted_trips, 6) DESC, score DESC, tie_break) AS place
FROM stable_pool WHERE cpn_type = 'article' AND adjusted_trips > 0
