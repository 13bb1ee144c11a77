WITH incoming AS (
    SELECT * FROM exported_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_id DESC) = 1
)
SELECT i.product_id, i.product_name, i.category, i.price, s.price AS previous_price,
       CASE WHEN s.product_id IS NULL THEN 'inserted'
            WHEN i.product_name IS NOT DISTINCT FROM s.product_name AND i.category IS NOT DISTINCT FROM s.category
                 AND i.price IS NOT DISTINCT FROM s.price THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM incoming i LEFT JOIN current_products s ON s.product_id = i.product_id
UNION ALL
SELECT product_id, product_name, category, price, price, 'retained'
FROM current_products ANTI JOIN incoming USING (product_id)
