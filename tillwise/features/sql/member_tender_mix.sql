SELECT g.mbrshp_sid, g.week_end,
    coalesce(sum(sales_pymt_amt) FILTER (tender_type_cd = 'CASH'), 0) AS cash_52w,
    coalesce(sum(sales_pymt_amt) FILTER (tender_type_cd IN ('CREDIT', 'CHARGE')), 0) AS credit_52w,
    coalesce(sum(sales_pymt_amt) FILTER (tender_type_cd = 'DEBIT'), 0) AS debit_52w,
    coalesce(sum(sales_pymt_amt) FILTER (tender_type_cd = 'EBT'), 0) AS ebt_52w,
    coalesce(sum(sales_pymt_amt) FILTER (tender_type_cd = 'STORECARD'), 0) AS store_card_52w,
    coalesce(sum(sales_pymt_amt) FILTER (is_coupon), 0) AS coupon_52w
FROM panel g LEFT JOIN payments p ON p.mbrshp_sid = g.mbrshp_sid AND purch_dt BETWEEN g.week_end - 363 AND g.week_end
GROUP BY ALL
