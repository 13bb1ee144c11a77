WITH targets(target_name, entity) AS (
    VALUES ('shipments', 'shipments'), ('product_suppliers', 'product_suppliers'), ('dim_products', 'products'),
           ('dim_suppliers', 'suppliers'), ('dim_customers', 'customers'), ('dim_promotions', 'promotions')
), written(entity, cells) AS (
    SELECT 'shipments', [shipment_id, order_id, carrier, tracking_number, shipment_status, delivery_date::VARCHAR]
    FROM exported_shipments
    UNION ALL
    SELECT 'product_suppliers', [product_supplier_id, product_id, supplier_id] FROM exported_links
    UNION ALL
    SELECT 'products', [p.product_id, product_name, category, price::VARCHAR, supplier_id]
    FROM exported_products p LEFT JOIN exported_links l ON l.product_id = p.product_id
    WHERE EXISTS (SELECT 1 FROM exported_links)
    UNION ALL
    SELECT 'suppliers', [supplier_id, supplier_name, contact_info]
    FROM exported_suppliers SEMI JOIN exported_links USING (supplier_id)
    UNION ALL
    SELECT 'customers', [customer_id, customer_name, email, address, signup_date::VARCHAR] FROM exported_customers
    UNION ALL
    SELECT 'promotions', [promo_id, discount::VARCHAR, start_date::VARCHAR, end_date::VARCHAR, campaign_type]
    FROM exported_promotions
)
SELECT target_name,
       (SELECT count(*) FROM export_lines e WHERE e.entity = t.entity AND loadable) AS source_lines,
       (SELECT count(*) FROM export_lines e WHERE e.entity = t.entity AND NOT loadable) AS refused_lines,
       (SELECT count(*) FROM written w WHERE w.entity = t.entity) AS written_rows,
       coalesce((SELECT sum(len(cells) - list_count(cells)) FROM written w WHERE w.entity = t.entity), 0)::BIGINT
           AS null_cells
FROM targets t
