-- The planned campaign's usable offers.
SELECT * FROM offer_catalogue JOIN planned_campaign USING (experiment_id) WHERE status = 'kept'
