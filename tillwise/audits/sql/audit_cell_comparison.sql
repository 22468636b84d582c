WITH figures AS (
    SELECT cell_id, ctrl_flag, count(*) AS placements, count(*) FILTER (NOT mailed) AS holdouts,
        sum(impressions) AS impressions,
        avg(trips_52w) FILTER (mailed OR force_flag = 'out') AS mean_trips,
        avg(store_spend_4w) FILTER (mailed OR force_flag = 'out') AS mean_spend_4w,
        avg(store_spend_12w) FILTER (mailed OR force_flag = 'out') AS mean_spend_12w,
        avg(store_spend_52w) FILTER (mailed OR force_flag = 'out') AS mean_spend_52w,
        stddev_samp(store_spend_52w) FILTER (mailed OR force_flag = 'out') AS stdev_spend_52w,
        estimated_share * (SELECT count(*) FROM audited_placements) AS estimate
    FROM audited_placements LEFT JOIN campaign_cells USING (cell_id)
    GROUP BY cell_id, ctrl_flag, estimated_share
), arms AS (
    SELECT avg(x) FILTER (ctrl_flag = 0) AS test, avg(x) FILTER (ctrl_flag = 1) AS control
    FROM (
        SELECT ctrl_flag, unnest([1, 2, 3, 4]) AS measure,
            unnest([mean_trips, mean_spend_4w, mean_spend_12w, mean_spend_52w]) AS x
        FROM figures
    )
    GROUP BY measure
)
SELECT * EXCLUDE (ctrl_flag, estimate),
    if(abs(placements - estimate) <= least(0.25 * estimate, 100000), 1, 0) AS size_ok,
    (SELECT count(*) = 4 FROM arms WHERE abs(test - control) < 0.05 * abs(control))::INT AS balanced
FROM figures
