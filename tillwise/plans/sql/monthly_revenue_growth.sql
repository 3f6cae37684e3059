-- Each month's revenue beside that of the calendar month before.
-- uses: delivered_payments
WITH months AS (
    SELECT date_trunc('month', purchased) AS first_day, sum(amount) AS amount
    FROM delivered_payments
    WHERE purchased IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(m.first_day, '%Y-%m') AS month, m.amount::DOUBLE AS monthly_revenue,
       round(1000000 * (m.amount - prior.amount) / (100 * prior.amount)) / 100 AS growth_pct,
       (sum(m.amount) OVER (ORDER BY m.first_day))::DOUBLE AS cumulative_revenue
FROM months m LEFT JOIN months prior ON prior.first_day + INTERVAL 1 MONTH = m.first_day
