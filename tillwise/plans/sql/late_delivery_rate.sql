-- Late and on-time deliveries, once per review.
-- uses: delivered_orders, clean_reviews
SELECT count(*) FILTER (is_late = 0) AS on_time_rows,
       count(*) FILTER (is_late = 1) AS late_rows,
       100 * late_rows / nullif(count(*), 0) AS late_pct
FROM delivered_orders LEFT JOIN clean_reviews USING (order_id)
