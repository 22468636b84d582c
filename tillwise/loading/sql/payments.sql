-- Distinct tenders that match a receipt.
SELECT p.*, r.purch_dt, r.week_end, r.site_nbr, r.mbrshp_sid AS receipt_member,
    tender_type_cd IN ('CPN', 'PCUM', 'PCUS', 'PCUE', 'PCUB', 'PCUR') AS is_coupon
FROM (SELECT DISTINCT * FROM receipt_payments) p
JOIN receipts r USING (purch_hdr_id)
