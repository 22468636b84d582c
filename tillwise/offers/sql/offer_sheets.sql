-- Every sheet row with its text parsed.
SELECT *,
    try_cast(regexp_extract(cpn_dollar_off, '^\$?([0-9]{1,6}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(11, 2)) AS dollar_off,
    try_cast(regexp_extract(price_range, '^\$?([0-9]{1,6}(\.[0-9]{1,2})?)(-|$)', 1) AS DECIMAL(11, 2)) AS low_price,
    try_strptime(regexp_extract(cpn_start, '^([1-9][0-9]?/){2}[1-9][0-9]{3}$'), '%m/%d/%Y')::DATE AS start_date,
    try_strptime(regexp_extract(cpn_end, '^([1-9][0-9]?/){2}[1-9][0-9]{3}$'), '%m/%d/%Y')::DATE AS end_date,
    list_distinct([nullif(trim(x, ' '), '') FOR x IN split(coalesce(article_list, ''), ',')]) AS articles,
    list_distinct([nullif(trim(x, ' '), '') FOR x IN split(coalesce(ah4_list, ''), ',')]) AS ah4_codes,
    list_distinct([nullif(trim(x, ' '), '') FOR x IN split(coalesce(ah5_list, ''), ',')]) AS ah5_codes,
    list_distinct([nullif(trim(x, ' '), '') FOR x IN split(coalesce(closure_ah5_list, ''), ',')]) AS closure_codes
FROM campaign_offers
