-- Thirty equal bins over the plausible delivery days, once per review.
-- uses: delivered_orders, clean_reviews
WITH kept AS (
    SELECT floor(date_diff('second', purchased, arrived) / 86400) AS days
    FROM delivered_orders LEFT JOIN clean_reviews USING (order_id)
    WHERE days BETWEEN 1 AND 99
), extent AS (
    SELECT min(days) - if(min(days) = max(days), 0.5, 0) AS low,
           greatest(max(days) - min(days), 1) AS span,
           sum(days) / count(*) AS mean_days
    FROM kept
    HAVING count(*) > 0
)
SELECT n::INTEGER AS bin,
       low + span * (n - 1) / 30 AS bin_low,
       low + span * n / 30 AS bin_high,
       (SELECT count(*) FROM kept WHERE least(30, floor(30 * (days - low) / span) + 1) = n)
           AS row_count,
       mean_days
FROM extent, generate_series(1, 30) AS bins(n)
