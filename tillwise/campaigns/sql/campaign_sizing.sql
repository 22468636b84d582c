WITH sized AS (
    SELECT * FROM offers WHERE experiment_id = (SELECT max(experiment_id) FROM offer_assignments)
), held AS (
    SELECT DISTINCT mbrshp_sid, cpn_nbr FROM last_assignments WHERE mail_flag = 1
), reached AS (
    SELECT DISTINCT mbrshp_sid, cpn_nbr
    FROM held JOIN sized USING (cpn_nbr) JOIN till_lines USING (mbrshp_sid)
    LEFT JOIN offer_article_coverage USING (experiment_id, cpn_nbr, article_nbr)
    WHERE is_purchase AND (cpn_type = 'basket' OR via IS NOT NULL)
        AND purch_dt + 364 BETWEEN (SELECT min(start_date) FROM sized) AND (SELECT max(end_date) FROM sized)
    GROUP BY mbrshp_sid, cpn_nbr, cpn_dollar_threshold, purch_hdr_id
    HAVING cpn_dollar_threshold IS NULL OR coalesce(sum(amount), 0) >= cpn_dollar_threshold
), counted AS (
    SELECT *, (SELECT count(*) FROM held WHERE held.cpn_nbr = sized.cpn_nbr) AS impressions,
        (SELECT count(*) FROM reached WHERE reached.cpn_nbr = sized.cpn_nbr) AS qualified
    FROM sized
)
SELECT cpn_nbr, cpn_type, impressions, qualified,
    qualified * CASE cpn_type WHEN 'article' THEN 0.37 WHEN 'category' THEN 0.25 WHEN 'basket' THEN 0.33 END
        AS redemptions,
    redemptions * dollar_off AS budget
FROM counted
