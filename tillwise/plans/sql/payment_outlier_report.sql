-- The fences of payment values and the payments beyond them.
-- uses: fenced_payments
SELECT max(first_quartile) / 100 AS q1,
       max(third_quartile) / 100 AS q3,
       max(third_quartile - first_quartile) / 100 AS iqr,
       max(low_fence) / 100 AS lower_bound,
       max(high_fence) / 100 AS upper_bound,
       count(*) FILTER (cents NOT BETWEEN low_fence AND high_fence) AS outliers,
       100 * outliers / nullif(count(*), 0) AS outlier_pct
FROM fenced_payments
