SELECT * EXCLUDE (experiment_id) FROM campaign_affinity SEMI JOIN planned_campaign USING (experiment_id)
