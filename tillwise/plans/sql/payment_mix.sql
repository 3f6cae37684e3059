-- Means are rounded in cents, where a half is exact.
-- uses: clean_payments
SELECT payment_type,
       count(*) AS total_transactions,
       sum(payment_value)::DOUBLE AS total_value,
       round(100 * sum(payment_value) / count(*)) / 100 AS avg_value,
       round(100 * sum(payment_installments) / count(payment_installments)) / 100
           AS avg_installments
FROM clean_payments
GROUP BY ALL
