SELECT category, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT * FROM logged_lines WHERE order_detail_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY seq_no DESC) = 1)
LEFT JOIN current_products USING (product_id)
GROUP BY category
