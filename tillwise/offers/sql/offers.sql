-- The latest sheet row of each campaign and offer number.
SELECT * FROM offer_sheets WHERE cpn_nbr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id, cpn_nbr ORDER BY row_id DESC) = 1
