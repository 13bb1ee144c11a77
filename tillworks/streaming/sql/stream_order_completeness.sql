WITH needed AS (SELECT ['order_details', 'orders', 'payments', 'shipments'] AS entities),
firsts AS (
    SELECT order_id, record_type, entities, count(*) AS n, min(arrived_at) AS first_at
    FROM log_records JOIN needed ON list_contains(entities, record_type)
    WHERE order_id IS NOT NULL GROUP BY ALL
), per_order AS (
    SELECT order_id, entities, sum(n)::BIGINT AS record_count, min(first_at) AS first_seen,
           CASE WHEN count(*) = 4 THEN max(first_at) END AS complete_at, list(record_type) AS seen
    FROM firsts GROUP BY order_id, entities
)
SELECT order_id, record_count, first_seen, complete_at,
       coalesce(array_to_string([name FOR name IN entities IF NOT list_contains(seen, name)], ','), '') AS missing_entities
FROM per_order
