-- Each customer's features from before a cutoff, and whether they bought in the 180 days after.
-- uses: clean_orders, clean_payments, clean_reviews, clean_order_items
WITH purchases AS (
    SELECT cutoff, split, order_id, customer_id, order_purchase_timestamp AS bought, payment_value
    FROM clean_orders JOIN clean_payments USING (order_id),
         (VALUES (DATE '2018-01-01', 'train'), (DATE '2018-07-01', 'test')) dates(cutoff, split)
    WHERE order_status = 'delivered'
), reviews AS (
    SELECT order_id, review_score, try_cast(review_creation_date AS TIMESTAMP) AS written
    FROM clean_reviews
    WHERE strftime(written, '%Y-%m-%d %H:%M:%S') = review_creation_date
), combined AS (
    SELECT cutoff, split, customer_id, max(bought) AS latest, count(DISTINCT p.order_id) AS orders,
           sum(payment_value)::DOUBLE AS total,
           round(100 * sum(payment_value) / count(*)) / 100 AS mean_amount,
           round(100 * sum(review_score) / count(review_score)) / 100 AS score,
           count(DISTINCT product_id) AS products
    FROM purchases p
    LEFT JOIN reviews r ON r.order_id = p.order_id AND written < cutoff
    LEFT JOIN clean_order_items i ON i.order_id = p.order_id
    WHERE bought < cutoff
    GROUP BY ALL
)
SELECT cutoff, customer_id, split,
       floor(epoch(cutoff::TIMESTAMP - latest) / 86400)::INTEGER AS recency_days,
       orders AS frequency, total AS monetary, mean_amount AS avg_order_value,
       coalesce(score, median(score) OVER (PARTITION BY cutoff), 0) AS avg_review_score,
       products AS unique_products,
       (NOT EXISTS (
           FROM purchases later
           WHERE later.customer_id IS NOT DISTINCT FROM c.customer_id
               AND bought >= c.cutoff AND bought < c.cutoff + 180
       ))::INTEGER AS is_churned
FROM combined c
