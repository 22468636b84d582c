-- Each category's lowest product group.
SELECT ah5_cd AS category_cd, min(ah4_cd) AS parent FROM items WHERE ah4_cd <> '' GROUP BY 1
