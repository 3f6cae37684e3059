-- The earliest record of each product, with a default category and medians for missing measures.
SELECT product_id,
       coalesce(product_category_name, 'unknown') AS product_category_name,
       coalesce(COLUMNS('.*_(g|cm)$'), median(COLUMNS('.*_(g|cm)$')) OVER ()) AS "\0"
FROM (
    SELECT product_id, product_category_name, nullif(COLUMNS('.*_(g|cm)$'), 'NaN'::DOUBLE) AS "\0"
    FROM raw_products
    WHERE source_row IN (SELECT min(source_row) FROM raw_products GROUP BY product_id)
)
