SELECT inventory_id, product_id, supplier_id, stock_level, last_updated
FROM logged_readings LEFT JOIN catalog_suppliers USING (product_id)
