-- The item that says where each article belongs today.
SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY article_nbr ORDER BY exp_dt DESC, gtin_cd DESC) = 1
