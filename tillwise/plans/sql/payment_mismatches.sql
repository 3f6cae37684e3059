-- Orders whose payments differ from their prices and freight.
-- uses: clean_order_items, clean_payments
WITH bills AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS due
    FROM clean_order_items
    GROUP BY ALL
), receipts AS (
    SELECT order_id, sum(payment_value) AS received FROM clean_payments GROUP BY ALL
)
SELECT order_id, coalesce(due, 0)::DOUBLE AS billed, coalesce(received, 0)::DOUBLE AS paid,
       (coalesce(received, 0) - coalesce(due, 0))::DOUBLE AS difference
FROM bills FULL JOIN receipts USING (order_id)
WHERE order_id IS NOT NULL AND difference <> 0
