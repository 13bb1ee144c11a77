WITH checks(entity, field_name) AS (
    VALUES ('customers', 'SignupDate'), ('products', 'Price'), ('promotions', 'Discount'),
           ('promotions', 'StartDate'), ('promotions', 'EndDate'), ('shipments', 'DeliveryDate')
), casts(entity, field_name, line_id, given, is_null) AS (
    SELECT 'customers', 'SignupDate', line_id, signup_text, signup_date IS NULL FROM exported_customers
    UNION ALL SELECT 'products', 'Price', line_id, price_text, price IS NULL FROM exported_products
    UNION ALL SELECT 'promotions', 'Discount', line_id, discount_text, discount IS NULL FROM exported_promotions
    UNION ALL SELECT 'promotions', 'StartDate', line_id, start_text, start_date IS NULL FROM exported_promotions
    UNION ALL SELECT 'promotions', 'EndDate', line_id, end_text, end_date IS NULL FROM exported_promotions
    UNION ALL SELECT 'shipments', 'DeliveryDate', line_id, delivery_text, delivery_date IS NULL FROM exported_shipments
)
SELECT entity, field_name, count(line_id) AS lines_read, count(line_id) - count(given) AS empty_values,
       count(given) FILTER (is_null) AS failed_values,
       min(line_id) FILTER (is_null AND given IS NOT NULL) AS first_failed_line_id,
       arg_min(given, line_id) FILTER (is_null AND given IS NOT NULL) AS first_failed_value
FROM checks LEFT JOIN casts USING (entity, field_name)
GROUP BY entity, field_name
