-- App coupon events for each member holding their user code.
SELECT mbrshp_sid, eventtype, offerid, eventdatetime::DATE AS event_date, offeractivedate,
    event_date + (6 - dayofweek(event_date))::INT AS week_end
FROM coupon_events JOIN accounts USING (usercode)
WHERE event_date <= DATE '2026-02-28'
