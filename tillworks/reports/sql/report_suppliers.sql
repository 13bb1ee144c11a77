WITH pairs AS (
    SELECT product_id, supplier_id, count(*) OVER (PARTITION BY product_id) = 1 AS is_sole
    FROM product_suppliers WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL GROUP BY 1, 2
),
sales AS (SELECT product_id, sum(quantity) AS sold, sum(subtotal) AS earned FROM current_lines GROUP BY 1)
SELECT supplier_id, count(*) AS product_count, count(*) FILTER (stock_level <= 0) AS out_of_stock,
       CAST(coalesce(sum(sold), 0) AS BIGINT) AS units, CAST(coalesce(sum(earned), 0) AS DECIMAL(18, 2)) AS revenue,
       count(*) FILTER (is_sole) AS sole_source_products,
       CAST(coalesce(sum(earned) FILTER (is_sole), 0) AS DECIMAL(18, 2)) AS sole_source_revenue
FROM pairs LEFT JOIN sales USING (product_id) LEFT JOIN current_stock USING (product_id)
GROUP BY 1
