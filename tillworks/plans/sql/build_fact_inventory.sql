SELECT inventory_id, product_id, supplier_id, stock_level, last_updated
FROM (SELECT DISTINCT * FROM all_readings) LEFT JOIN catalog_suppliers USING (product_id)
