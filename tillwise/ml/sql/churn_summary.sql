-- Churned and active customers.
-- uses: customer_spending
SELECT count(*) AS total_customers,
       count(*) FILTER (recency > 180) AS churned,
       total_customers - churned AS active,
       100 * churned / nullif(total_customers, 0) AS churn_pct
FROM customer_spending
