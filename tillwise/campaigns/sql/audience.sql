-- Mailable members whose card number is not in the global control group.
SELECT * FROM member_master
ANTI JOIN (SELECT mbrshp_nbr FROM member_master WHERE mail_status = 'C') USING (mbrshp_nbr)
WHERE mail_status = 'Y' AND mbrshp_nbr IS NOT NULL
