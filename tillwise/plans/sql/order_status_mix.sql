-- Number and share of orders per status.
-- uses: clean_orders
SELECT order_status, count(*) AS total_orders,
       round(10000 * count(*) / (SELECT count(*) FROM clean_orders)) / 100 AS percentage
FROM clean_orders
GROUP BY order_status
