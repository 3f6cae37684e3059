-- The fifteen known categories with the most item revenue.
-- uses: delivered_items, clean_products
SELECT product_category_name,
       (row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, product_category_name))::INTEGER
           AS revenue_rank,
       count(DISTINCT order_id) AS total_orders,
       sum(order_item_id)::BIGINT AS total_items_sold,
       sum(price)::DOUBLE AS total_revenue,
       round(100 * sum(price) / count(price)) / 100 AS avg_price,
       sum(freight_value)::DOUBLE AS total_freight
FROM delivered_items JOIN clean_products USING (product_id)
WHERE product_category_name <> 'unknown'
GROUP BY product_category_name
QUALIFY revenue_rank <= 15
