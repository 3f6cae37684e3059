-- Promised against actual delivery days per state.
-- uses: delivered_orders, clean_customers
SELECT customer_state, count(*) AS total_orders, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM (
    SELECT customer_state, date_diff('second', purchased, arrived) / 86400 AS actual,
           date_diff('second', purchased, promised) / 86400 - actual AS miss
    FROM delivered_orders JOIN clean_customers USING (customer_id)
)
WHERE miss IS NOT NULL
GROUP BY ALL
