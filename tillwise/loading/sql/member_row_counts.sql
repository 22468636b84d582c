-- What a sample must report for each member it draws.
SELECT mbrshp_sid,
    (SELECT count(*) FROM receipts t WHERE t.mbrshp_sid = m.mbrshp_sid) AS receipts,
    (SELECT count(*) FROM till_lines t WHERE t.mbrshp_sid = m.mbrshp_sid) AS lines,
    (SELECT count(*) FROM payments t WHERE t.mbrshp_sid = m.mbrshp_sid) AS payments,
    (SELECT count(DISTINCT mbrshp_hist_sid) FROM member_history t WHERE t.mbrshp_sid = m.mbrshp_sid) AS history_rows
FROM member_master m
