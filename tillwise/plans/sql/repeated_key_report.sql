-- Ids that occur in more than one raw record.
WITH records AS (
    SELECT 'orders' AS source, order_id AS key_value, * FROM raw_orders
    UNION ALL BY NAME SELECT 'customers' AS source, customer_id AS key_value, * FROM raw_customers
    UNION ALL BY NAME SELECT 'products' AS source, product_id AS key_value, * FROM raw_products
    UNION ALL BY NAME SELECT 'reviews' AS source, review_id AS key_value, * FROM raw_reviews
    UNION ALL BY NAME SELECT 'sellers' AS source, seller_id AS key_value, * FROM raw_sellers
)
SELECT source, key_value, count(*) AS row_count, min(source_row) AS kept_source_row,
       count(DISTINCT row(*COLUMNS(* EXCLUDE (source_row)))) AS versions
FROM records
GROUP BY source, key_value
HAVING count(*) > 1
