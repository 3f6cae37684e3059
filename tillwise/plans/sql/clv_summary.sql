-- The average customer.
-- uses: customer_lifetime_value
SELECT avg(customer_lifespan_days) AS avg_lifespan_days,
       avg(total_orders) AS avg_purchase_frequency,
       avg(avg_order_value) AS avg_order_value,
       avg(predicted_clv) AS avg_clv
FROM customer_lifetime_value
