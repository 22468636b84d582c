WITH pairs AS (
    SELECT mbrshp_sid, cpn_nbr, cpn_dollar_threshold AS threshold, basket, mail_score,
        sha256(concat(experiment_id, cpn_nbr, mbrshp_sid)) AS lot
    FROM offers JOIN planned_campaign USING (experiment_id) CROSS JOIN audience JOIN recent_totals USING (mbrshp_sid)
    WHERE cpn_type = 'basket' AND threshold IS NOT NULL
)
SELECT mbrshp_sid, 'tier' AS strategy, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY lot DESC) AS rank,
    cpn_nbr, threshold
FROM pairs WHERE threshold = CASE WHEN basket < 50 OR mail_score < 0.1 THEN 50 WHEN basket < 400 THEN 100 END
UNION ALL
SELECT mbrshp_sid, 'hardest', row_number() OVER (PARTITION BY mbrshp_sid ORDER BY threshold DESC, lot DESC) AS rank,
    cpn_nbr, threshold
FROM pairs QUALIFY rank <= 2
UNION ALL
SELECT mbrshp_sid, 'stretch', row_number() OVER (
    PARTITION BY mbrshp_sid ORDER BY threshold <= basket, abs(threshold - basket), lot DESC) AS rank, cpn_nbr, threshold
FROM pairs QUALIFY rank <= 2
