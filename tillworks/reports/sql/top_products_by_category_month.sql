WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, category, product_id,
           coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) AS order_count
    FROM current_lines JOIN current_orders USING (order_id) JOIN current_products USING (product_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT month_start, category,
       (row_number() OVER (PARTITION BY month_start, category ORDER BY revenue DESC, product_id))::INTEGER AS rank_no,
       product_id, revenue, order_count
FROM sold
QUALIFY rank_no <= 10
