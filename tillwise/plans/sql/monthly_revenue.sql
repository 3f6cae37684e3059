-- Delivered orders and their payments per purchase month.
-- uses: delivered_payments
SELECT strftime(purchased, '%Y-%m') AS month,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS monthly_revenue
FROM delivered_payments
WHERE purchased IS NOT NULL
GROUP BY ALL
