WITH checks(table_name, column_name) AS (
    VALUES ('order_details', 'order_id'), ('order_promotions', 'order_id'), ('payments', 'order_id'),
           ('shipments', 'order_id'), ('order_status_history', 'order_id'), ('order_details', 'product_id'),
           ('inventory', 'product_id'), ('product_suppliers', 'product_id'), ('order_promotions', 'promo_id'),
           ('shop_orders', 'customer_id'), ('product_suppliers', 'supplier_id')
), pointers(table_name, column_name, seq_no, id) AS (
    SELECT 'order_details', 'order_id', seq_no, order_id FROM order_details
    UNION SELECT 'order_promotions', 'order_id', seq_no, order_id FROM order_promotions
    UNION SELECT 'payments', 'order_id', seq_no, order_id FROM payments
    UNION SELECT 'shipments', 'order_id', seq_no, order_id FROM shipments
    UNION SELECT 'order_status_history', 'order_id', seq_no, order_id FROM order_status_history
    UNION SELECT 'order_details', 'product_id', seq_no, product_id FROM order_details
    UNION SELECT 'inventory', 'product_id', seq_no, product_id FROM inventory
    UNION SELECT 'product_suppliers', 'product_id', seq_no, product_id FROM product_suppliers
    UNION SELECT 'order_promotions', 'promo_id', seq_no, promo_id FROM order_promotions
    UNION SELECT 'shop_orders', 'customer_id', seq_no, customer_id FROM shop_orders
    UNION SELECT 'product_suppliers', 'supplier_id', seq_no, supplier_id FROM product_suppliers
), known(column_name, known_id) AS (
    SELECT 'order_id', order_id FROM shop_orders
    UNION SELECT 'product_id', product_id FROM products
    UNION SELECT 'promo_id', promo_id FROM promotions
    UNION SELECT 'customer_id', customer_id FROM exported_customers
    UNION SELECT 'supplier_id', supplier_id FROM exported_suppliers
)
SELECT c.table_name, c.column_name, count(seq_no) AS checked_rows, count(seq_no) - count(id) AS null_rows,
       count(id) FILTER (known_id IS NULL) AS orphan_rows, count(DISTINCT id) FILTER (known_id IS NULL) AS orphan_keys
FROM checks c
LEFT JOIN pointers p ON p.table_name = c.table_name AND p.column_name = c.column_name
LEFT JOIN known k ON k.column_name = c.column_name AND known_id = id
GROUP BY ALL
