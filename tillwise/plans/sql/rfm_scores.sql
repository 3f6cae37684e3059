-- A value's quintile follows from how many values are strictly smaller.
-- uses: customer_spending
WITH placed AS (
    SELECT *, greatest(count(*) OVER () - 1, 1) AS others,
           rank() OVER (ORDER BY recency) - 1 AS more_recent,
           rank() OVER (ORDER BY orders, customer_id NULLS FIRST) - 1 AS less_frequent,
           rank() OVER (ORDER BY spent) - 1 AS spent_less
    FROM customer_spending
    WHERE last_purchase IS NOT NULL
)
SELECT customer_id, last_purchase, recency, orders AS frequency, spent::DOUBLE AS monetary,
       6 - greatest(1, ceil(5 * more_recent / others))::INTEGER AS r_score,
       greatest(1, ceil(5 * less_frequent / others))::INTEGER AS f_score,
       greatest(1, ceil(5 * spent_less / others))::INTEGER AS m_score,
       r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score >= 13 THEN 'Champions'
            WHEN rfm_score >= 10 THEN 'Loyal Customers'
            WHEN rfm_score >= 7 THEN 'Potential Loyalists'
            WHEN rfm_score >= 5 THEN 'At Risk'
            ELSE 'Lost Customers' END AS segment
FROM placed
