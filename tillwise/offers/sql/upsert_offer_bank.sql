SELECT cpn_nbr, experiment_id, if(lead(experiment_id) OVER w IS NULL, 'current', 'displaced') AS state,
    lead(experiment_id) OVER w AS replaced_by, cpn_type, cpn_desc, cpn_dollar_off
FROM offers WINDOW w AS (PARTITION BY cpn_nbr ORDER BY experiment_id)
