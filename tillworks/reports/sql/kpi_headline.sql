WITH scopes(order_scope, revenue, total_orders) AS (
    SELECT 'all', sum(total_amount), count(*) FROM current_orders
    UNION ALL
    SELECT 'not_canceled', sum(total_amount), count(*) FROM current_orders WHERE order_status IS DISTINCT FROM 'Canceled'
)
SELECT order_scope, coalesce(revenue, 0)::DECIMAL(18, 2) AS total_revenue, total_orders,
       total_revenue::DOUBLE / nullif(total_orders, 0) AS avg_order_value
FROM scopes
