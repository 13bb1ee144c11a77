SELECT p.product_id, product_name, category, price, supplier_id
FROM exported_products p LEFT JOIN exported_links l ON l.product_id = p.product_id
WHERE EXISTS (SELECT 1 FROM exported_links)
