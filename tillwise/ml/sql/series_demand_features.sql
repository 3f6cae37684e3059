-- Monthly orders per state and category, with features from earlier months only.
-- uses: delivered_items, clean_customers, clean_products
WITH demand AS (
    SELECT customer_state, product_category_name,
           (12 * (year(purchased) - min(year(purchased)) OVER ()) + month(purchased))::INTEGER
               AS month_num,
           month(purchased)::INTEGER AS month, count(DISTINCT order_id) AS total_orders
    FROM delivered_items
    JOIN clean_customers USING (customer_id)
    JOIN clean_products USING (product_id)
    WHERE purchased IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY customer_state, product_category_name, year(purchased), month(purchased)
)
SELECT *, lag(total_orders, 1) OVER months AS lag_1, lag(total_orders, 2) OVER months AS lag_2,
       lag(total_orders, 3) OVER months AS lag_3, (lag_1 + lag_2 + lag_3) / 3 AS prior_mean_3,
       if(row_number() OVER (series ORDER BY month_num DESC) <= 3, 'test', 'train') AS split
FROM demand
WINDOW series AS (PARTITION BY customer_state, product_category_name),
       months AS (PARTITION BY customer_state, product_category_name ORDER BY month_num)
QUALIFY lag_3 IS NOT NULL
