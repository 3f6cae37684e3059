-- Features and label of the delivered orders that have the times for them.
-- uses: delivered_orders
SELECT order_id,
       date_diff('second', purchased, approved) / 3600 AS approval_hours,
       floor(date_diff('second', purchased, promised) / 86400)::INTEGER AS estimated_days,
       hour(purchased)::INTEGER AS purchase_hour,
       month(purchased)::INTEGER AS purchase_month,
       (isodow(purchased) - 1)::INTEGER AS purchase_dayofweek,
       is_late
FROM delivered_orders
WHERE approval_hours IS NOT NULL AND estimated_days IS NOT NULL
