-- Each campaign's earliest in-home date and its channel.
SELECT experiment_id, min(inhome_date) AS inhome_date, upper(min(channel)) AS channel,
    min(inhome_date) + (6 - dayofweek(min(inhome_date)))::INT AS inhome_week
FROM campaign_cells GROUP BY 1
