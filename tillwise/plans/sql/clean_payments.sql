-- Each positive payment once.
SELECT DISTINCT * FROM raw_payments WHERE payment_value > 0
