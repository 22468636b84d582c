-- The baseline slate with each row's place in its member's order.
SELECT *, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY score DESC, category_cd) AS place FROM cf_baseline_slate
