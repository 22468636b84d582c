WITH faults AS (
    SELECT experiment_id, 'missing_number' AS check_name FROM offer_sheets WHERE cpn_nbr IS NULL
    UNION ALL SELECT experiment_id, 'repeated_number' FROM offer_sheets WHERE cpn_nbr IS NOT NULL
    GROUP BY experiment_id, cpn_nbr HAVING count(*) > 1
    UNION ALL SELECT experiment_id, 'bad_amount' FROM offer_sheets WHERE dollar_off IS NULL
    UNION ALL SELECT experiment_id, 'bad_date' FROM offer_sheets WHERE start_date IS NULL OR end_date IS NULL
    UNION ALL SELECT experiment_id, 'date_order' FROM offer_sheets WHERE start_date > end_date
    UNION ALL SELECT experiment_id, 'no_price' FROM offer_sheets WHERE cpn_type = 'article' AND price_range IS NULL
    UNION ALL SELECT experiment_id, 'unknown_article'
    FROM (SELECT DISTINCT experiment_id, unnest(articles) AS code FROM offer_sheets)
    WHERE code NOT IN (SELECT article_nbr FROM item_master)
), checks AS (
    SELECT experiment_id, count(*) FILTER (cpn_type = 'article') AS article_rows,
        unnest(['missing_number', 'repeated_number', 'bad_amount', 'bad_date', 'date_order', 'no_price',
            'unknown_article']) AS check_name
    FROM offer_sheets GROUP BY experiment_id
)
SELECT experiment_id, check_name, count(f.check_name) AS errors,
    (errors = 0 OR (check_name = 'no_price' AND 4 * errors <= article_rows))::INT AS passed
FROM checks LEFT JOIN faults f USING (experiment_id, check_name)
GROUP BY experiment_id, check_name, article_rows
