SELECT category, supplier_id, count(*) AS product_count, count(*) FILTER (stock_level <= 0) AS out_of_stock,
       coalesce(sum(stock_level), 0)::BIGINT AS stock_units,
       coalesce(sum(stock_level * price::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS stock_value
FROM current_stock
LEFT JOIN current_products USING (product_id)
LEFT JOIN (SELECT DISTINCT product_id, supplier_id FROM product_suppliers WHERE supplier_id IS NOT NULL) USING (product_id)
GROUP BY category, supplier_id
