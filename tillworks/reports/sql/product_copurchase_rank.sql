WITH RECURSIVE edges AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS weight
    FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
), nodes AS (
    SELECT product_id, count(*) AS neighbour_count, sum(weight)::BIGINT AS strength, count(*) OVER () AS n
    FROM edges GROUP BY product_id
), scores(iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (product_id) JOIN edges USING (product_id)
    WHERE iteration < 10 GROUP BY iteration, neighbour, n
)
SELECT product_id, neighbour_count, strength, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 10
