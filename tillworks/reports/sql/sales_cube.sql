SELECT grouping(month_start, category, order_status)::INTEGER AS rolled_up, month_start, category, order_status,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS revenue
FROM current_lines
JOIN (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM current_orders) USING (order_id)
LEFT JOIN current_products USING (product_id)
GROUP BY CUBE (month_start, category, order_status)
HAVING count(*) > 0
