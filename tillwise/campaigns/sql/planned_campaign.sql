-- The newest campaign that has cells.
SELECT * FROM campaigns ORDER BY experiment_id DESC LIMIT 1
