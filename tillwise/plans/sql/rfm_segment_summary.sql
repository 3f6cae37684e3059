-- Means per RFM segment.
-- uses: rfm_scores
SELECT segment, count(customer_id) AS total_customers, avg(monetary) AS avg_monetary,
       avg(frequency) AS avg_frequency, avg(recency) AS avg_recency
FROM rfm_scores
GROUP BY ALL
