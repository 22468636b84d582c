-- The categories from which each member's one may be drawn.
WITH shortlists AS (SELECT * FROM ranked_slate WHERE place <= 10), popular AS (
    SELECT *, max(score) OVER (PARTITION BY mbrshp_sid) AS best_score FROM shortlists
    WHERE category_cd IN (SELECT category_cd FROM shortlists GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
)
SELECT mbrshp_sid, best_score, count(*) OVER (PARTITION BY mbrshp_sid) AS choices, category_cd, score
FROM popular WHERE score >= best_score - 0.05
