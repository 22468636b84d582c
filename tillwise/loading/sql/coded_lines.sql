-- Lines once per product level at which they have a code.
SELECT * FROM (
    SELECT *, unnest(['AH4', 'AH5', 'ARTICLE', 'BRAND']) AS level, unnest([ah4_cd, ah5_cd, article_nbr, brand]) AS code
    FROM till_lines
)
WHERE code <> ''
