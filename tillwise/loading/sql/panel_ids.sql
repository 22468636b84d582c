-- Shoppers, and members who have not long lapsed.
SELECT mbrshp_sid FROM receipts WHERE mbrshp_sid IS NOT NULL
UNION
SELECT mbrshp_sid FROM member_master WHERE mbrshp_exp_dt >= DATE '2025-11-30'
