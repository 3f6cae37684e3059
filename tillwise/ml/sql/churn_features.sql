-- Sums and means over every combination of an order's payments, reviews and items.
-- uses: delivered_payments, clean_reviews, clean_order_items, customer_spending
WITH combined AS (
    SELECT customer_id AS id, sum(amount)::DOUBLE AS total,
           round(100 * sum(amount) / count(*)) / 100 AS mean_amount,
           round(100 * sum(review_score) / count(review_score)) / 100 AS score,
           count(DISTINCT product_id) AS products
    FROM delivered_payments
    LEFT JOIN clean_reviews USING (order_id)
    LEFT JOIN clean_order_items USING (order_id)
    GROUP BY ALL
)
SELECT customer_id, coalesce(recency, 0) AS recency_days, orders AS frequency, total AS monetary,
       mean_amount AS avg_order_value,
       coalesce(score, median(score) OVER (), 0) AS avg_review_score,
       products AS unique_products, (recency_days > 180)::INTEGER AS is_churned
FROM customer_spending JOIN combined ON id IS NOT DISTINCT FROM customer_id
