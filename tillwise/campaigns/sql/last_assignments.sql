-- The distinct slots of the newest campaign that has any.
SELECT DISTINCT * FROM offer_assignments WHERE experiment_id = (SELECT max(experiment_id) FROM offer_assignments)
