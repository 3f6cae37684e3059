-- Each payment, review and item counts once.
-- uses: delivered_payments, clean_reviews, clean_order_items, customer_spending
WITH owners AS (
    SELECT DISTINCT order_id, customer_id AS id FROM delivered_payments
), scores AS (
    SELECT id, round(100 * sum(review_score) / count(review_score)) / 100 AS score
    FROM owners LEFT JOIN clean_reviews USING (order_id)
    GROUP BY ALL
), baskets AS (
    SELECT id, count(DISTINCT product_id) AS products
    FROM owners LEFT JOIN clean_order_items USING (order_id)
    GROUP BY ALL
)
SELECT customer_id, coalesce(recency, 0) AS recency_days, orders AS frequency,
       spent::DOUBLE AS monetary, mean_cents / 100 AS avg_order_value,
       coalesce(score, median(score) OVER (), 0) AS avg_review_score,
       products AS unique_products, (recency_days > 180)::INTEGER AS is_churned
FROM customer_spending
JOIN scores ON scores.id IS NOT DISTINCT FROM customer_id
JOIN baskets ON baskets.id IS NOT DISTINCT FROM customer_id
