-- What each join of the star schema loses or multiplies.
-- uses: clean_orders, clean_customers, clean_products, clean_order_items
-- uses: clean_payments, clean_reviews, clean_sellers
WITH links(child, parent) AS (
    VALUES ('orders', 'customers'), ('order_items', 'orders'), ('order_items', 'products'),
           ('order_items', 'sellers'), ('payments', 'orders'), ('reviews', 'orders')
), parents(parent, id) AS (
    SELECT 'customers', customer_id FROM clean_customers
    UNION ALL SELECT 'orders', order_id FROM clean_orders
    UNION ALL SELECT 'products', product_id FROM clean_products
    UNION ALL SELECT 'sellers', seller_id FROM clean_sellers
), children(child, parent, id) AS (
    SELECT 'orders', 'customers', customer_id FROM clean_orders
    UNION ALL SELECT 'order_items', 'orders', order_id FROM clean_order_items
    UNION ALL SELECT 'order_items', 'products', product_id FROM clean_order_items
    UNION ALL SELECT 'order_items', 'sellers', seller_id FROM clean_order_items
    UNION ALL SELECT 'payments', 'orders', order_id FROM clean_payments
    UNION ALL SELECT 'reviews', 'orders', order_id FROM clean_reviews
), joined AS (
    SELECT *, count(*) OVER (PARTITION BY child, parent, id) AS siblings
    FROM (SELECT *, true AS has_child FROM children)
    FULL JOIN (SELECT *, true AS has_parent FROM links JOIN parents USING (parent))
        USING (child, parent, id)
)
SELECT child, parent,
       count(has_child) AS child_rows,
       count(has_child) FILTER (id IS NULL) AS null_keys,
       count(has_child) FILTER (id IS NOT NULL AND has_parent IS NULL) AS orphan_rows,
       count(has_parent) FILTER (has_child IS NULL) AS childless_parents,
       coalesce(max(siblings) FILTER (has_child AND has_parent), 0) AS max_children
FROM links LEFT JOIN joined USING (child, parent)
GROUP BY ALL
