SELECT mbrshp_sid, kind, subject, channel, min(gap) AS days
FROM (
    SELECT mbrshp_sid, c.channel, abs(c.inhome_date - p.inhome_date) AS gap,
        unnest(['class', 'type']) AS kind, unnest([cpn_class_id::TEXT, cpn_type]) AS subject
    FROM offer_assignments JOIN offers USING (experiment_id, cpn_nbr) JOIN campaigns c USING (experiment_id)
    JOIN planned_campaign p ON p.experiment_id <> c.experiment_id
    WHERE mail_flag = 1 AND c.channel IS NOT NULL AND c.inhome_date IS NOT NULL
)
WHERE subject IS NOT NULL GROUP BY ALL
