-- Customers by rising number of orders.
-- uses: customer_spending
SELECT customer_id, orders AS frequency,
       row_number() OVER (ORDER BY orders, customer_id NULLS FIRST) AS frequency_rank
FROM customer_spending
