-- Orders, deliveries and late deliveries per purchase day.
-- uses: clean_orders
SELECT order_purchase_timestamp::DATE AS purchase_date,
       count(*) AS total_orders,
       count(*) FILTER (order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (order_status = 'delivered'
                        AND order_delivered_customer_date > order_estimated_delivery_date)
           AS late_orders
FROM clean_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
