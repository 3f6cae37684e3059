-- The ten states with the most revenue.
-- uses: delivered_payments, clean_customers
SELECT customer_state,
       (row_number() OVER (ORDER BY sum(amount) DESC, customer_state NULLS FIRST))::INTEGER
           AS revenue_rank,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(amount)::DOUBLE AS total_revenue,
       round(100 * sum(amount) / count(*)) / 100 AS avg_order_value
FROM delivered_payments JOIN clean_customers USING (customer_id)
GROUP BY customer_state
QUALIFY revenue_rank <= 10
