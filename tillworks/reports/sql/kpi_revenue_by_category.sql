WITH categories AS (
    SELECT category, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS revenue
    FROM current_lines JOIN current_orders USING (order_id) LEFT JOIN current_products USING (product_id)
    GROUP BY category
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS share FROM categories
