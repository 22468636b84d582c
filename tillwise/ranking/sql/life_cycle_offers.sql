-- The fixed offer of each member who is due one.
SELECT mbrshp_sid,
    CASE WHEN tenure < 150 THEN 'WELCOME' WHEN mbrshp_exp_dt - DATE '2026-02-28' BETWEEN 1 AND 60 THEN 'RENEW' END
        AS cpn_nbr
FROM audience WHERE cpn_nbr IS NOT NULL
