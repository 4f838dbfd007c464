SELECT
    customer_id, r AS recency_score, f AS frequency_score, m AS monetary_score,
    CASE
        WHEN least(r, f, m) >= 4 THEN 'Champions'
        WHEN least(r, f, m) >= 3 THEN 'Loyal'
        WHEN r >= 4 AND f <= 2 THEN 'New'
        WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 'Potential Loyalist'
        WHEN r >= 3 AND f <= 2 AND m >= 2 THEN 'Promising'
        WHEN r = 2 THEN if(f >= 3, 'Need Attention', 'About to Sleep')
        WHEN r = 1 AND f >= 2 THEN if(f >= 4, 'Cant Lose', 'At Risk')
        ELSE 'Hibernating'
    END AS segment
FROM (
    SELECT customer_id, recency_score AS r, frequency_score AS f, monetary_score AS m
    FROM customer_rfm_scores
)
