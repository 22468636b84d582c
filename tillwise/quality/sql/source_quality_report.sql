WITH per_key AS (
    SELECT 'receipt_headers' AS table_name, count(*) AS n, count(DISTINCT t) AS variants
    FROM receipt_headers t GROUP BY purch_hdr_id
    UNION ALL SELECT 'receipt_lines', count(*), count(DISTINCT t)
    FROM receipt_lines t GROUP BY purch_hdr_id, purch_dtl_id
    UNION ALL SELECT 'receipt_payments', count(*), count(DISTINCT t)
    FROM receipt_payments t GROUP BY purch_hdr_id, purch_pymt_seq_id
    UNION ALL SELECT 'item_master', count(*), count(DISTINCT t) FROM item_master t GROUP BY gtin_cd, article_nbr
    UNION ALL SELECT 'members', count(*), count(DISTINCT t) FROM members t GROUP BY mbrshp_sid
    UNION ALL SELECT 'member_history', count(*), count(DISTINCT t) FROM member_history t GROUP BY mbrshp_sid, eff_dt
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    (table_name = 'member_history'
        OR repeated_keys <= if(table_name = 'receipt_payments', 0.01, 0.05) * row_count)::INT AS passed
FROM per_key GROUP BY table_name
