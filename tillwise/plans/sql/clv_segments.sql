-- Means per lifetime-value quartile.
-- uses: customer_lifetime_value
SELECT clv_segment, count(customer_id) AS customers, avg(predicted_clv) AS avg_clv,
       avg(total_spent) AS avg_spent
FROM customer_lifetime_value
WHERE clv_segment IS NOT NULL
GROUP BY ALL
