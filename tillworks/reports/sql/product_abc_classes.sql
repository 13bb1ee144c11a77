WITH earners AS (
    SELECT product_id, sum(subtotal)::DECIMAL(18, 2) AS revenue FROM current_lines
    WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS total
    FROM earners WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, rank_no, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
