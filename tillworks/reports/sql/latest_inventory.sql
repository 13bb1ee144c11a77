SELECT product_id, inventory_id, stock_level, last_updated FROM current_stock
