-- Number and share of delivered orders' reviews per score.
-- uses: clean_reviews, delivered_orders
WITH scores AS (SELECT review_score FROM clean_reviews JOIN delivered_orders USING (order_id))
SELECT review_score, count(*) AS total_reviews,
       round(10000 * count(*) / (SELECT count(*) FROM scores)) / 100 AS percentage
FROM scores
GROUP BY review_score
