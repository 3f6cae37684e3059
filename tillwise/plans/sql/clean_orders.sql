-- The earliest record of each order, with its times parsed strictly.
SELECT order_id, customer_id, order_status,
       try_strptime(
           regexp_extract(
               regexp_replace(COLUMNS('.*_(timestamp|at|date)$'), '^0000', ''),
               '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
           '%Y-%m-%d %H:%M:%S') AS "\0"
FROM raw_orders
WHERE source_row IN (SELECT min(source_row) FROM raw_orders GROUP BY order_id)
