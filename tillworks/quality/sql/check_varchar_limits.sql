WITH limits(source_name, names, lengths) AS (
    VALUES ('shop_orders', ['order_id', 'customer_id', 'order_status'], [50, 50, 50]),
           ('order_details', ['product_id'], [50]),
           ('order_promotions', ['promo_id'], [50]),
           ('payments', ['payment_method', 'payment_status'], [50, 50]),
           ('inventory', ['inventory_id', 'product_id'], [50, 50]),
           ('customers', ['CustomerID', 'Name', 'Email', 'Address'], [50, 255, 255, 255]),
           ('suppliers', ['SupplierID', 'Name', 'ContactInfo'], [50, 255, 255]),
           ('products', ['ProductID', 'Name', 'Category'], [50, 255, 100]),
           ('promotions', ['PromoID', 'CampaignType'], [50, 100])
), checks AS (
    SELECT source_name, unnest(names) AS column_name, unnest(lengths) AS max_length, generate_subscripts(names, 1) AS place
    FROM limits
), loaded(source_name, row_id, texts) AS (
    SELECT 'shop_orders', seq_no, [order_id, customer_id, order_status] FROM shop_orders
    UNION SELECT 'order_details', seq_no, [product_id] FROM order_details
    UNION SELECT 'order_promotions', seq_no, [promo_id] FROM order_promotions
    UNION SELECT 'payments', seq_no, [payment_method, payment_status] FROM payments
    UNION SELECT 'inventory', seq_no, [inventory_id, product_id] FROM inventory
    UNION SELECT 'customers', line_id, [customer_id, customer_name, email, address] FROM exported_customers
    UNION SELECT 'suppliers', line_id, [supplier_id, supplier_name, contact_info] FROM exported_suppliers
    UNION SELECT 'products', line_id, [product_id, product_name, category] FROM exported_products
    UNION SELECT 'promotions', line_id, [promo_id, campaign_type] FROM exported_promotions
)
SELECT source_name, column_name, max_length,
       count(*) FILTER (length(texts[place]) > max_length) AS over_chars,
       count(*) FILTER (strlen(texts[place]) > max_length) AS over_bytes,
       max(strlen(texts[place]))::INTEGER AS longest_bytes
FROM checks LEFT JOIN loaded USING (source_name)
GROUP BY source_name, column_name, max_length
