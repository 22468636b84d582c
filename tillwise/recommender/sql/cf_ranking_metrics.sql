WITH first_picks AS (SELECT * FROM ranked_slate WHERE place = 1), precisions AS (
    SELECT sum(if(place <= 5, so_far / place, 0)) / least(5, count(*)) AS x
    FROM (
        SELECT *, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY place) AS so_far
        FROM ranked_slate WHERE future_trips > 0
    )
    GROUP BY mbrshp_sid
), percentiles AS (
    SELECT avg((s.future_trips > f.future_trips)::INT) FILTER (s.place > 1) AS x
    FROM ranked_slate s JOIN first_picks f USING (mbrshp_sid) GROUP BY mbrshp_sid HAVING max(s.future_trips) > 0
), commonest AS (SELECT category_cd, count(*) AS n FROM first_picks GROUP BY 1 ORDER BY n DESC, 1 LIMIT 1)
SELECT count(*) AS pairs, sqrt(avg(pow(score - future_trips, 2))) AS rmse, avg(score) AS mean_score,
    count(*) FILTER (score < 0.05) AS low_scores, (SELECT category_cd FROM commonest) AS top_category,
    (SELECT n FROM commonest) AS top_members, (SELECT avg(x) FROM precisions) AS map_at_5,
    (SELECT avg(x) FROM percentiles) AS mean_percentile_rank
FROM cf_baseline_slate
