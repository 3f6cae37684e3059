-- Every data cell of the raw sources as text, with NaN as null and -0.0 as 0.0. Each source also
-- has one empty record without a number, so that the columns of an empty source are listed.
SELECT source, record, column_name,
       CASE WHEN NOT regexp_matches(column_name, '_(g|cm|lat|lng)$') THEN text
            WHEN text = '-0.0' THEN '0.0'
            WHEN text NOT IN ('nan', '-nan') THEN replace(text, 'inf', 'Infinity') END AS cell
FROM (
    SELECT 'orders' AS source, * FROM (
        SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM raw_orders
        UNION ALL BY NAME SELECT NULL AS record
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (record)))
    UNION ALL SELECT 'customers', * FROM (
        SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM raw_customers
        UNION ALL BY NAME SELECT NULL AS record
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (record)))
    UNION ALL SELECT 'products', * FROM (
        SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM raw_products
        UNION ALL BY NAME SELECT NULL AS record
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (record)))
    UNION ALL SELECT 'order_items', * FROM (
        SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM raw_order_items
        UNION ALL BY NAME SELECT NULL AS record
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (record)))
    UNION ALL SELECT 'payments', * FROM (
        SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM raw_payments
        UNION ALL BY NAME SELECT NULL AS record
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (record)))
    UNION ALL SELECT 'reviews', * FROM (
        SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM raw_reviews
        UNION ALL BY NAME SELECT NULL AS record
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (record)))
    UNION ALL SELECT 'sellers', * FROM (
        SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM raw_sellers
        UNION ALL BY NAME SELECT NULL AS record
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (record)))
    UNION ALL SELECT 'geolocation', * FROM (
        SELECT row_number() OVER () AS record, COLUMNS(*)::VARCHAR FROM raw_geolocation
        UNION ALL BY NAME SELECT NULL AS record
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (record)))
)
WHERE column_name <> 'source_row'
