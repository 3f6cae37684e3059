-- Each order's payments in one row.
-- uses: clean_payments
SELECT order_id,
       try_cast(sum(payment_value) AS DECIMAL(18, 2)) AS total_payment,
       max(payment_installments) AS num_installments,
       count(DISTINCT payment_type) AS payment_types
FROM clean_payments
WHERE order_id IS NOT NULL
GROUP BY ALL
