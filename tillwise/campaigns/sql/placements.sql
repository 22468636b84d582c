-- Each member placed in a campaign's cell.
SELECT experiment_id, cell_id, mbrshp_sid, bool_or(mail_flag = 1) AS mailed, count(*) AS slots,
    count(*) FILTER (mail_flag = 1) AS impressions,
    experiment_id = (SELECT max(experiment_id) FROM offer_assignments) AS is_last
FROM (SELECT DISTINCT * FROM offer_assignments) GROUP BY experiment_id, cell_id, mbrshp_sid
