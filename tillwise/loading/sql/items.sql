-- The winning row of each barcode and article.
SELECT * FROM item_master
QUALIFY row_number() OVER (
    PARTITION BY gtin_cd, article_nbr
    ORDER BY exp_dt DESC, eff_dt DESC, article_desc DESC, mch3_cd DESC, mch3_desc DESC, mc_cd DESC, ah4_cd DESC,
        ah4_desc DESC, ah5_cd DESC, ah5_desc DESC, ah6_desc DESC, brand DESC, mbr_facing_category DESC) = 1
