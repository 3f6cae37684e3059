-- The exact buyer counts that approx_state_month_customers estimates.
-- uses: delivered_orders, clean_customers
SELECT customer_state, strftime(purchased, '%Y-%m') AS month, count(*) AS total_orders,
       count(DISTINCT customer_id) AS customers
FROM delivered_orders JOIN clean_customers USING (customer_id)
WHERE purchased IS NOT NULL AND customer_state IS NOT NULL
GROUP BY CUBE (customer_state, month)
HAVING count(*) > 0
