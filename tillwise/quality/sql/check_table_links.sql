WITH sides AS (
    SELECT 'receipt_lines -> receipt_headers' AS link, purch_hdr_id::TEXT AS k, 1 AS side FROM receipt_lines
    UNION SELECT 'receipt_lines -> receipt_headers', purch_hdr_id, 2 FROM receipt_headers
    UNION SELECT 'receipt_payments -> receipt_headers', purch_hdr_id, 1 FROM receipt_payments
    UNION SELECT 'receipt_payments -> receipt_headers', purch_hdr_id, 2 FROM receipt_headers
    UNION SELECT 'receipt_lines -> item_master', gtin_cd || '|' || article_nbr, 1 FROM receipt_lines
    UNION SELECT 'receipt_lines -> item_master', gtin_cd || '|' || article_nbr, 2 FROM item_master
    UNION SELECT 'receipt_headers -> members', mbrshp_sid, 1 FROM receipt_headers
    UNION SELECT 'receipt_headers -> members', mbrshp_sid, 2 FROM members
    UNION SELECT 'member_history -> members', mbrshp_sid, 1 FROM member_history
    UNION SELECT 'member_history -> members', mbrshp_sid, 2 FROM members
    UNION SELECT 'email_events -> members', mbrshp_nbr, 1 FROM email_events
    UNION SELECT 'email_events -> members', mbrshp_nbr, 2 FROM members
    UNION SELECT 'offer_assignments -> campaign_cells', cell_id, 1 FROM offer_assignments
    UNION SELECT 'offer_assignments -> campaign_cells', cell_id, 2 FROM campaign_cells
    UNION SELECT 'offer_assignments -> campaign_offers', experiment_id || '|' || cpn_nbr, 1 FROM offer_assignments
    UNION SELECT 'offer_assignments -> campaign_offers', experiment_id || '|' || cpn_nbr, 2 FROM campaign_offers
)
SELECT link, count(*) FILTER (seen = 3) AS matched, count(*) FILTER (seen = 1) AS only_left,
    count(*) FILTER (seen = 2) AS only_right, matched / nullif(matched + only_left, 0) AS coverage,
    (matched >= 3 * only_left)::INT AS passed
FROM (SELECT link, k, sum(side) AS seen FROM sides WHERE k IS NOT NULL GROUP BY ALL)
GROUP BY link
