-- Every payment beside the quartiles and fences of all payments, in cents.
-- uses: clean_payments
SELECT *, first_quartile - 1.5 * (third_quartile - first_quartile) AS low_fence,
          third_quartile + 1.5 * (third_quartile - first_quartile) AS high_fence
FROM (
    SELECT *, (payment_value * 100::HUGEINT)::DOUBLE AS cents,
           quantile_cont(cents, 0.25) OVER () AS first_quartile,
           quantile_cont(cents, 0.75) OVER () AS third_quartile
    FROM clean_payments
)
