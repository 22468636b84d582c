SELECT mbrshp_sid, category_cd,
    if(past_trips <= 1 OR 10 * allowance >= plain_ratio, 'stretch', 'hook') AS label,
    if(past_trips <= 1 OR 10 * allowance >= buyer_ratio, 'stretch', 'hook') AS buyer_label,
    score * (1 + 1.5 * buyer_ratio) AS boosted_score
FROM slate_habits
