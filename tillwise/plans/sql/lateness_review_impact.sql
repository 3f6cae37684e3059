-- Review scores of late and on-time orders per state.
-- uses: clean_reviews, delivered_orders, clean_customers
SELECT customer_state,
       count(*) AS total_reviews,
       count(*) FILTER (is_late = 1) AS late_reviews,
       avg(review_score) FILTER (is_late = 0) AS avg_score_on_time,
       avg(review_score) FILTER (is_late = 1) AS avg_score_late,
       nullif(corr(is_late, review_score), 'NaN'::DOUBLE) AS correlation
FROM clean_reviews
JOIN delivered_orders USING (order_id)
LEFT JOIN clean_customers USING (customer_id)
WHERE review_score IS NOT NULL
GROUP BY ALL
