-- Each item record once, with its deadline parsed strictly.
SELECT * REPLACE (
           try_strptime(
               regexp_extract(
                   regexp_replace(shipping_limit_date, '^0000', ''),
                   '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
               '%Y-%m-%d %H:%M:%S') AS shipping_limit_date)
FROM (SELECT DISTINCT * FROM raw_order_items)
