SELECT (row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, product_id))::INTEGER AS rank_no,
       product_id, product_name, category, count(DISTINCT order_id) AS order_count
FROM current_lines JOIN current_orders USING (order_id) LEFT JOIN current_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, product_name, category
QUALIFY rank_no <= 10
