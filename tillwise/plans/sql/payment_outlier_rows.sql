-- The payments beyond the fences.
-- uses: fenced_payments
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       if(cents < low_fence, 'low', 'high') AS side
FROM fenced_payments
WHERE cents NOT BETWEEN low_fence AND high_fence
