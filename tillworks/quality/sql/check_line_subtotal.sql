SELECT order_detail_id, order_id, product_id, quantity, price, subtotal,
       (quantity * price::DECIMAL(21, 2))::DECIMAL(21, 2) AS expected_subtotal,
       CASE WHEN subtotal IS NULL OR expected_subtotal IS NULL THEN 'uncheckable'
            WHEN subtotal <> expected_subtotal THEN 'mismatch' END AS problem
FROM current_lines LEFT JOIN current_products USING (product_id)
WHERE problem IS NOT NULL
