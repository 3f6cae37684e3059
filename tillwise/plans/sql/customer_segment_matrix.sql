-- RFM segments crossed with lifetime-value segments.
-- uses: rfm_scores, customer_lifetime_value
SELECT segment, clv_segment, count(*) AS customers,
       sum(monetary::DECIMAL(28, 2))::DOUBLE AS total_spent,
       count(*) FILTER (recency > 180) AS churned_customers,
       sum(if(recency > 180, monetary, 0)::DECIMAL(28, 2))::DOUBLE AS churned_spent,
       avg(predicted_clv) AS avg_clv
FROM rfm_scores r
JOIN customer_lifetime_value v ON r.customer_id IS NOT DISTINCT FROM v.customer_id
GROUP BY ALL
