WITH figures AS (
    SELECT if(tenure < 150, 0, coalesce(decile, 10)) AS band, mailed::INT AS mail_flag, count(*) AS placements,
        sum(slots) AS slots, avg(trips_52w) AS mean_trips, avg(store_spend_52w) AS mean_spend,
        mean_spend / nullif(mean_trips, 0) AS basket, min(mbrshp_exp_dt) AS first_expiry,
        max(mbrshp_exp_dt) AS last_expiry
    FROM audited_placements LEFT JOIN member_master USING (mbrshp_sid) GROUP BY 1, 2
)
SELECT *, if(mean_spend > (
    SELECT arg_max(b.mean_spend, b.band) FROM figures b
    WHERE b.mail_flag = a.mail_flag AND b.band > 0 AND b.band < a.band), 1, 0) AS spend_rises
FROM figures a
