WITH pairs AS (
    SELECT a.order_id, a.product_id AS product_1, b.product_id AS product_2
    FROM basket_items a JOIN basket_items b ON b.order_id = a.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2) >= 5
), triples AS (
    SELECT p.*, product_id AS product_3
    FROM pairs p JOIN basket_items i ON i.order_id = p.order_id AND product_2 < product_id
    QUALIFY count(*) OVER (PARTITION BY product_1, product_2, product_3) >= 5
)
SELECT product_1, product_2, product_3, NULL AS product_4, count(*) AS order_count FROM triples GROUP BY ALL
UNION ALL
SELECT product_1, product_2, product_3, product_id, count(*)
FROM triples t JOIN basket_items i ON i.order_id = t.order_id AND product_3 < product_id
GROUP BY ALL HAVING count(*) >= 5
