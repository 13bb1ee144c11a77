WITH sold AS (SELECT * FROM current_lines SEMI JOIN current_orders USING (order_id)),
totals AS (
    SELECT coalesce(sum(total_amount), 0) AS revenue, (revenue * 100)::HUGEINT AS cents, count(*) AS n FROM current_orders
), figures(visual, item, figure) AS (
    SELECT 'total_revenue', NULL, revenue FROM totals
    UNION ALL SELECT 'total_orders', NULL, n FROM totals
    UNION ALL SELECT 'average_order_value', NULL, (sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)))::BIGINT * 0.01
              FROM totals
    UNION ALL SELECT 'orders_over_time', order_date::VARCHAR, count(*) FROM current_orders
              WHERE order_date IS NOT NULL GROUP BY order_date
    UNION ALL (SELECT 'top_products', product_id, count(DISTINCT order_id) AS n FROM sold
               WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY n DESC, product_id LIMIT 10)
    UNION ALL SELECT 'revenue_by_category', category, coalesce(sum(subtotal), 0)
              FROM sold LEFT JOIN current_products USING (product_id) GROUP BY category
)
SELECT visual, item, figure::DECIMAL(18, 2) AS figure FROM figures
