-- Lags count rows, and the mean includes the current month.
-- uses: monthly_demand
SELECT *, lag(total_orders, 1) OVER months AS lag_1, lag(total_orders, 2) OVER months AS lag_2,
       lag(total_orders, 3) OVER months AS lag_3,
       (total_orders + lag_1 + lag_2) / 3 AS rolling_mean_3,
       if(row_number() OVER (ORDER BY month_num DESC) <= 3, 'test', 'train') AS split
FROM monthly_demand
WINDOW months AS (ORDER BY month_num)
QUALIFY lag_3 IS NOT NULL
