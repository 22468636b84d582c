SELECT mbrshp_sid, week_end, week_end - 6 AS week_start, week_end - 21 AS anchor_4w, week_end - 49 AS anchor_8w,
    week_end - 77 AS anchor_12w, week_end - 175 AS anchor_26w, week_end - 357 AS anchor_52w,
    (EXISTS (SELECT 1 FROM receipts r WHERE r.mbrshp_sid = p.mbrshp_sid))::INT AS is_shopper
FROM panel p
