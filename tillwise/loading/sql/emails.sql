-- Email records for each member holding their card number.
SELECT m.mbrshp_sid, e.*, first_open_date + (6 - dayofweek(first_open_date))::INT AS week_end
FROM email_events e JOIN member_master m USING (mbrshp_nbr)
WHERE length(mbrshp_nbr) = 11
