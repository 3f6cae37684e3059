-- The headline figures.
-- uses: clean_payments, delivered_orders, clean_customers, clean_sellers, clean_reviews
-- uses: late_delivery_rate, peak_shopping_time
SELECT (SELECT sum(payment_value)::DOUBLE FROM clean_payments) AS total_revenue,
       (SELECT count(order_id) FROM delivered_orders) AS total_orders,
       (SELECT count(customer_id) FROM clean_customers) AS total_customers,
       (SELECT count(seller_id) FROM clean_sellers) AS total_sellers,
       (SELECT round(100 * sum(review_score) / count(review_score)) / 100 FROM clean_reviews)
           AS avg_review_score,
       (SELECT late_pct FROM late_delivery_rate) AS late_pct,
       peak_hour, peak_day
FROM peak_shopping_time
