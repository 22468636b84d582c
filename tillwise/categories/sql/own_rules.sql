-- The latest rule written for each level and code.
SELECT category_type AS level, category_cd AS code, * EXCLUDE (category_type, category_cd) FROM exclusion_rules
QUALIFY row_number() OVER (PARTITION BY category_type, category_cd ORDER BY rule_id DESC) = 1
