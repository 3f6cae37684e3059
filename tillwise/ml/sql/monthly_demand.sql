-- The months with more than ten delivered orders.
-- uses: delivered_orders
SELECT (12 * (year - (SELECT min(year(purchased)) FROM delivered_orders)) + month)::INTEGER
           AS month_num, *
FROM (
    SELECT year(purchased)::INTEGER AS year, month(purchased)::INTEGER AS month,
           count(order_id) AS total_orders
    FROM delivered_orders
    WHERE purchased IS NOT NULL
    GROUP BY ALL
)
WHERE total_orders > 10
