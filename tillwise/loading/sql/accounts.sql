-- Which member holds which user code.
SELECT DISTINCT * FROM (SELECT mbrshp_sid, unnest(usercodes) AS usercode FROM members) WHERE usercode IS NOT NULL
