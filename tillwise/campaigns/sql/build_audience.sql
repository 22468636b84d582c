SELECT mbrshp_sid, if(length(mbrshp_nbr) < 11, lpad(mbrshp_nbr, 11, '0'), mbrshp_nbr) AS mbrshp_nbr,
    probability AS score, decile, if(fhh_ind = 'Y', 2, 1) AS pieces
FROM audience
