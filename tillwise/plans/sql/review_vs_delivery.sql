-- Mean delivery days per review score.
-- uses: clean_reviews, delivered_orders
SELECT review_score,
       sum(date_diff('second', purchased, arrived)) / (86400 * count(purchased))
           AS avg_delivery_days
FROM clean_reviews JOIN delivered_orders USING (order_id)
WHERE arrived IS NOT NULL
GROUP BY ALL
