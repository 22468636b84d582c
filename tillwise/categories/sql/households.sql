-- Members who are neither house accounts nor resellers.
SELECT mbrshp_sid FROM member_master WHERE mbrshp_nbr NOT LIKE '088%'
EXCEPT
SELECT mbrshp_sid FROM till_lines WHERE is_trip GROUP BY mbrshp_sid, year(purch_dt) HAVING sum(amount) >= 500000
