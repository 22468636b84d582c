WITH picks AS (
    SELECT lambda_value, category_cd,
        if(past_trips <= 1 OR lambda_value * allowance >= plain_ratio, 'stretch', 'hook') AS label
    FROM (SELECT *, unnest([1, 3, 5, 10, 15, 20, 30, 40]) AS lambda_value FROM slate_habits)
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid, lambda_value, label ORDER BY score DESC, category_cd) = 1
)
SELECT lambda_value, label,
    row_number() OVER (PARTITION BY lambda_value, label ORDER BY count(*) DESC, category_cd) AS rank,
    category_cd, count(*) AS member_count
FROM picks GROUP BY lambda_value, label, category_cd QUALIFY rank <= 5
