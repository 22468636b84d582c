SELECT mbrshp_sid, strategy, row_number() OVER (
    PARTITION BY mbrshp_sid, strategy
    ORDER BY sha256(concat(experiment_id, cpn_nbr, if(strategy = 'personal', mbrshp_sid, NULL))) DESC) AS rank, cpn_nbr
FROM (SELECT mbrshp_sid, unnest(['personal', 'shared']) AS strategy FROM audience) CROSS JOIN planned_offers
QUALIFY rank <= 6
