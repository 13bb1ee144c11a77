WITH days AS (
    SELECT order_date, count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM current_orders WHERE order_date IS NOT NULL GROUP BY order_date
), spans AS (
    SELECT d.*, sum(e.revenue) FILTER (d.order_date - e.order_date < 7)::DECIMAL(18, 2) AS revenue_7d,
           sum(e.revenue) FILTER (d.order_date - e.order_date < 28)::DECIMAL(18, 2) AS revenue_28d,
           sum(e.revenue) - d.revenue AS earlier
    FROM days d JOIN days e ON e.order_date BETWEEN d.order_date - 28 AND d.order_date
    GROUP BY d.order_date, d.order_count, d.revenue
)
SELECT * EXCLUDE (earlier), earlier > 0 AND 14 * revenue > earlier AS is_peak FROM spans
