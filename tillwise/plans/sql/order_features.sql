-- Delivery, calendar and approval figures of every order.
-- uses: clean_orders
SELECT order_id,
       floor(date_diff('second', purchased, order_delivered_customer_date) / 86400)::INTEGER
           AS delivery_time_days,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INTEGER
           AS is_late_delivery,
       year(purchased)::INTEGER AS purchase_year,
       month(purchased)::INTEGER AS purchase_month,
       day(purchased)::INTEGER AS purchase_day,
       hour(purchased)::INTEGER AS purchase_hour,
       (isodow(purchased) - 1)::INTEGER AS purchase_dayofweek,
       quarter(purchased)::INTEGER AS purchase_quarter,
       date_diff('second', purchased, order_approved_at) / 3600 AS approval_time_hours
FROM (SELECT *, order_purchase_timestamp AS purchased FROM clean_orders)
