-- One row per customer with a paid, delivered order.
-- uses: delivered_payments
SELECT customer_id,
       count(DISTINCT order_id) AS orders,
       sum(amount) AS spent,
       round(100 * sum(amount) / count(*)) AS mean_cents,
       min(purchased) AS first_purchase,
       max(purchased) AS last_purchase,
       (date_diff('second', max(purchased), max(max(purchased)) OVER ()) // 86400)::INTEGER
           AS recency
FROM delivered_payments
GROUP BY customer_id
