-- The busiest hour and weekday.
-- uses: shopping_time_profile
SELECT max(position) FILTER (dimension = 'hour') AS peak_hour,
       max(total_orders) FILTER (dimension = 'hour') AS peak_hour_orders,
       max(label) FILTER (dimension = 'weekday') AS peak_day,
       max(total_orders) FILTER (dimension = 'weekday') AS peak_day_orders
FROM (
    SELECT * FROM shopping_time_profile
    QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY total_orders DESC, position) = 1
)
