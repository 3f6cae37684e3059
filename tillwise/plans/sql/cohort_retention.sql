-- Buyers per first-purchase month and months since.
-- uses: delivered_payments, customer_spending
WITH counts AS (
    SELECT strftime(first_purchase, '%Y-%m') AS cohort,
           date_diff('month', first_purchase, purchased)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS customers
    FROM delivered_payments JOIN customer_spending USING (customer_id)
    WHERE purchased IS NOT NULL
    GROUP BY ALL
)
SELECT counts.*, round(10000 * counts.customers / outset.customers) / 100 AS retention_pct
FROM counts JOIN counts outset ON outset.cohort = counts.cohort AND outset.months_since = 0
