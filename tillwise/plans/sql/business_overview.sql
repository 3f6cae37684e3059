-- Totals over the payments of delivered orders.
-- uses: delivered_payments
SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       sum(amount)::DOUBLE AS total_revenue,
       round(100 * sum(amount) / count(*)) / 100 AS avg_order_value,
       max(amount)::DOUBLE AS max_order_value,
       min(amount)::DOUBLE AS min_order_value
FROM delivered_payments
