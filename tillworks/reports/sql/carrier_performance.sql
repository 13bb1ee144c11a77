WITH lags AS (
    SELECT carrier, date_trunc('month', order_date)::DATE AS month_start, (delivery_date - order_date)::INTEGER AS lag_days
    FROM current_shipments JOIN current_orders USING (order_id)
)
SELECT carrier, month_start, count(*) AS shipment_count, avg(lag_days) AS avg_days,
       list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_days,
       list(lag_days ORDER BY lag_days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (lag_days > 7) / count(*) AS late_share
FROM lags
WHERE lag_days IS NOT NULL
GROUP BY carrier, month_start
