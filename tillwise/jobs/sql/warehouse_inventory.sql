-- The rows of each stored table.
-- uses: clean_orders, clean_customers, clean_products, clean_sellers, clean_order_items
-- uses: clean_payments, clean_reviews, master_dataset
SELECT 'dim_orders' AS table_name, count(*) AS row_count FROM clean_orders
UNION ALL SELECT 'dim_customers', count(*) FROM clean_customers
UNION ALL SELECT 'dim_products', count(*) FROM clean_products
UNION ALL SELECT 'dim_sellers', count(*) FROM clean_sellers
UNION ALL SELECT 'fact_order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'fact_payments', count(*) FROM clean_payments
UNION ALL SELECT 'fact_reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'master_dataset', count(*) FROM master_dataset
