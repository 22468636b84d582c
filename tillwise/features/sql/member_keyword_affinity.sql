WITH described AS (
    SELECT gtin_cd, article_nbr, ' ' || concat_ws(' | ', ah4_desc, ah5_desc, ah6_desc) || ' ' AS words FROM items
), kinds AS (
    SELECT gtin_cd, article_nbr,
        regexp_matches(words, ' (MEN|MENS|MEN''S) ') AS men,
        regexp_matches(words, ' (WOMEN|WOMENS|WOMEN''S) ') AS women,
        regexp_matches(words, ' (PET|PETS|PET''S) ') AND NOT regexp_matches(words, ' (FUNERAL|URN) ') AS pet,
        regexp_matches(words, ' (CHILDREN|CHILDREN''S|KID|KIDS|KID''S|GIRL|GIRLS|GIRL''S|BOY|BOYS|BOY''S) ')
            AND NOT regexp_matches(words, ' (NEWBORN/INFANT|CEREAL) ') AS children,
        regexp_matches(words, ' (BABY|BABY''S|BABIES|INFANT|DIAPERS|NEWBORN) ')
            AND NOT regexp_matches(words, ' (RIBS|COTTON SWABS|WIPES) ') AS baby
    FROM described
)
SELECT mbrshp_sid, week_end,
    max(if(is_store AND men AND NOT women, 1, 0)) AS bought_men,
    max(if(is_store AND women AND NOT men, 1, 0)) AS bought_women,
    max(if(is_store AND pet, 1, 0)) AS bought_pet,
    max(if(is_store AND children, 1, 0)) AS bought_children,
    max(if(is_store AND baby, 1, 0)) AS bought_baby
FROM trailing_year_lines LEFT JOIN kinds USING (gtin_cd, article_nbr)
GROUP BY ALL
