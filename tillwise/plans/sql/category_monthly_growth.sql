-- Each category's month beside the calendar month before.
-- uses: delivered_items, clean_products
WITH monthly AS (
    SELECT product_category_name AS category, date_trunc('month', purchased) AS first_day,
           count(DISTINCT order_id) AS orders, count(*) AS items, coalesce(sum(price), 0) AS amount
    FROM delivered_items JOIN clean_products USING (product_id)
    WHERE purchased IS NOT NULL
    GROUP BY ALL
)
SELECT m.category AS product_category_name, strftime(m.first_day, '%Y-%m') AS month,
       m.orders AS total_orders, m.items AS items_sold, m.amount::DOUBLE AS revenue,
       round(1000000 * m.amount / nullif(100 * sum(m.amount) OVER (PARTITION BY m.first_day), 0))
           / 100 AS share_pct,
       round(1000000 * (m.amount - prior.amount) / nullif(100 * prior.amount, 0)) / 100
           AS growth_pct
FROM monthly m
LEFT JOIN monthly prior
    ON prior.category = m.category AND prior.first_day + INTERVAL 1 MONTH = m.first_day
