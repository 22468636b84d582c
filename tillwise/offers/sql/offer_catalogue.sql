-- Offers with their status.
SELECT *,
    CASE WHEN cpn_type <> 'article' THEN 'kept'
        WHEN NOT coalesce(eligible = 1 AND promo_type IN ('Paper Coupon', 'Clipless Coupon'), false) THEN 'ineligible'
        WHEN len(articles) = 0 THEN 'no_articles'
        WHEN list_has_any(articles, (
            SELECT list(code) FROM inherit_exclusions
            WHERE level = 'ARTICLE' AND upper(exclusion_type) IN ('CONTENT', 'PURCHASE_CYCLE', 'INVENTORY')
        )) THEN 'excluded'
        ELSE 'kept' END AS status
FROM offers
