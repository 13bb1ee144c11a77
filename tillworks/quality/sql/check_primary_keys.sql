WITH written(table_name, key_value, line_id) AS (
    SELECT 'dim_customers', customer_id, line_id FROM exported_customers
    UNION ALL SELECT 'dim_promotions', promo_id, line_id FROM exported_promotions
    UNION ALL SELECT 'dim_suppliers', supplier_id, line_id FROM exported_suppliers SEMI JOIN exported_links USING (supplier_id)
    UNION ALL SELECT 'dim_products', p.product_id, p.line_id
              FROM exported_products p LEFT JOIN exported_links l ON l.product_id = p.product_id
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT line_id) AS source_lines
FROM written
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
