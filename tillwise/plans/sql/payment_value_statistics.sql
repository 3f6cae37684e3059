-- Quartiles are interpolated in cents, where quarters are exact.
-- uses: clean_payments
SELECT payment_type,
       count(*) AS payments,
       sum(payment_value)::DOUBLE / count(*) AS mean_value,
       stddev_pop(payment_value) AS std_value,
       min(cents) / 100 AS min_value,
       quantile_cont(cents, 0.25) / 100 AS q1,
       quantile_cont(cents, 0.5) / 100 AS median_value,
       quantile_cont(cents, 0.75) / 100 AS q3,
       max(cents) / 100 AS max_value
FROM (SELECT *, (payment_value * 100::HUGEINT)::DOUBLE AS cents FROM clean_payments)
GROUP BY ALL
