-- Delivered orders, with short names for their times.
-- uses: clean_orders
SELECT order_id, customer_id,
       order_purchase_timestamp AS purchased,
       order_approved_at AS approved,
       order_delivered_carrier_date AS handed_over,
       order_delivered_customer_date AS arrived,
       order_estimated_delivery_date AS promised,
       coalesce(arrived > promised, false)::INTEGER AS is_late
FROM clean_orders
WHERE order_status = 'delivered'
