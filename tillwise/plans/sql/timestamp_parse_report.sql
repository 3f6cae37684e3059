-- A time is valid if parsing and printing it gives the same text.
WITH texts AS (
    SELECT column_name, text
    FROM raw_orders
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_(timestamp|at|date)$')))
    UNION ALL SELECT 'shipping_limit_date', shipping_limit_date FROM raw_order_items
), parsed AS (
    SELECT *, text IS NULL AS missing, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS time,
           coalesce(strftime(time, '%Y-%m-%d %H:%M:%S') = text AND year(time) > 0, false) AS valid
    FROM texts
)
SELECT column_name,
       count(*) FILTER (missing) AS missing_values,
       count(text) FILTER (NOT valid) AS invalid_values,
       count(*) FILTER (valid) AS valid_values,
       min(time) FILTER (valid) AS earliest,
       max(time) FILTER (valid) AS latest
FROM unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
             'order_delivered_customer_date', 'order_estimated_delivery_date',
             'shipping_limit_date']) AS listed(column_name)
LEFT JOIN parsed USING (column_name)
GROUP BY ALL
