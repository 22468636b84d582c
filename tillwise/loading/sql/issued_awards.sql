-- Distinct reward certificates in the week of their issue.
SELECT DISTINCT mbrshp_sid, a.cert_nbr, a.amount, a.issue_dt, a.issue_dt + (6 - dayofweek(a.issue_dt))::INT AS week_end
FROM (SELECT mbrshp_sid, unnest(awards) AS a FROM members)
WHERE a.issue_dt <= DATE '2026-02-28'
