-- Spending projected to a year, and its quartile.
-- uses: customer_spending
WITH valued AS (
    SELECT customer_id, orders AS total_orders, spent::DOUBLE AS total_spent,
           mean_cents / 100 AS avg_order_value, first_purchase, last_purchase,
           (date_diff('second', first_purchase, last_purchase) // 86400 + 1)::INTEGER
               AS customer_lifespan_days,
           mean_cents * orders * 365 / (100 * customer_lifespan_days) AS predicted_clv
    FROM customer_spending
), placed AS (
    SELECT *, rank() OVER (ORDER BY predicted_clv NULLS LAST) - 1 AS smaller,
           greatest(count(predicted_clv) OVER () - 1, 1) AS others
    FROM valued
)
SELECT * EXCLUDE (smaller, others),
       CASE WHEN predicted_clv IS NOT NULL THEN
           ['Bronze', 'Silver', 'Gold', 'Platinum']
               [greatest(1, ceil(4 * smaller / others))::INTEGER]
       END AS clv_segment
FROM placed
