WITH landed_tables(table_name) AS (
    VALUES ('shop_orders'), ('order_details'), ('order_promotions'), ('payments'), ('shipments'),
           ('order_status_history'), ('inventory')
), contents(table_name, seq_no, id, content) AS (
    SELECT 'shop_orders', seq_no, order_id, [customer_id, order_date, (total_amount + 0)::VARCHAR, order_status]
    FROM shop_orders
    UNION ALL
    SELECT 'order_details', seq_no, order_detail_id, [order_id, product_id, quantity::VARCHAR, (subtotal + 0)::VARCHAR]
    FROM order_details
    UNION ALL
    SELECT 'order_promotions', seq_no, order_promotion_id, [order_id, promo_id, (discount_applied + 0)::VARCHAR]
    FROM order_promotions
    UNION ALL
    SELECT 'payments', seq_no, payment_id, [order_id, payment_method, payment_status, (amount + 0)::VARCHAR] FROM payments
    UNION ALL
    SELECT 'shipments', seq_no, shipment_id, [order_id, carrier, tracking_number, shipment_status, delivery_date]
    FROM shipments
    UNION ALL
    SELECT 'order_status_history', seq_no, order_status_id, [order_id, order_status, status_date] FROM order_status_history
    UNION ALL
    SELECT 'inventory', seq_no, inventory_id, [product_id, stock_level::VARCHAR, last_updated] FROM inventory
), per_id AS (
    SELECT table_name, id, count(*) AS n_rows, count(DISTINCT seq_no) AS n_records, count(DISTINCT content) AS n_contents
    FROM contents GROUP BY table_name, id
)
SELECT table_name, coalesce(sum(n_rows), 0)::BIGINT AS total_rows,
       coalesce(sum(n_rows - n_records), 0)::BIGINT AS replayed_rows,
       coalesce(sum(n_records - n_contents), 0)::BIGINT AS resent_records,
       count(id) AS distinct_ids, count(id) FILTER (n_contents > 1) AS changed_ids
FROM landed_tables LEFT JOIN per_id USING (table_name)
GROUP BY table_name
