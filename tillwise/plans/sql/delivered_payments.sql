-- One row per payment of a delivered order.
-- uses: delivered_orders, clean_payments
SELECT order_id, customer_id, purchased, payment_value AS amount
FROM delivered_orders JOIN clean_payments USING (order_id)
