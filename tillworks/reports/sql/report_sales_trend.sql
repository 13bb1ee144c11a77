WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM current_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue, (m.revenue - p.revenue)::DECIMAL(18, 2) AS revenue_delta,
       revenue_delta::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth, y.revenue AS year_ago_revenue,
       (sum(m.revenue) OVER (PARTITION BY year(m.month_start) ORDER BY m.month_start))::DECIMAL(18, 2) AS year_to_date
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month_start = m.month_start - INTERVAL 12 MONTH
