-- Orders per hour, weekday and month.
-- uses: clean_orders
WITH purchases AS (SELECT order_purchase_timestamp AS t FROM clean_orders WHERE t IS NOT NULL)
SELECT dimension, place::INTEGER AS position, label, count(*) AS total_orders
FROM (
    SELECT 'hour' AS dimension, hour(t) AS place, hour(t) || ':00' AS label FROM purchases
    UNION ALL SELECT 'weekday', isodow(t) - 1, dayname(t) FROM purchases
    UNION ALL SELECT 'month', month(t), strftime(t, '%b') FROM purchases
)
GROUP BY ALL
