-- One row per item of a delivered order.
-- uses: clean_order_items, delivered_orders
SELECT * FROM clean_order_items JOIN delivered_orders USING (order_id)
