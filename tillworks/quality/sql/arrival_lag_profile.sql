WITH related(table_name, seq_no, order_id, arrived_at) AS (
    SELECT 'order_details', seq_no, order_id, arrived_at FROM order_details
    UNION SELECT 'order_promotions', seq_no, order_id, arrived_at FROM order_promotions
    UNION SELECT 'payments', seq_no, order_id, arrived_at FROM payments
    UNION SELECT 'shipments', seq_no, order_id, arrived_at FROM shipments
    UNION SELECT 'order_status_history', seq_no, order_id, arrived_at FROM order_status_history
), lags AS (
    SELECT table_name, (epoch_us(arrived_at) - epoch_us(started_at)) / 1e6 AS lag_seconds
    FROM related LEFT JOIN (SELECT order_id, min(arrived_at) AS started_at FROM shop_orders GROUP BY order_id) USING (order_id)
)
SELECT table_name,
       CASE WHEN lag_seconds IS NULL THEN 'no_order' WHEN lag_seconds < 0 THEN 'before_order'
            WHEN lag_seconds <= 300 THEN 'within_300s' WHEN lag_seconds <= 840 THEN 'within_840s'
            WHEN lag_seconds <= 86400 THEN 'within_24h' ELSE 'later' END AS lag_band,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM lags
GROUP BY table_name, lag_band
