SELECT line_id, entity AS record_type, drop_date AS ingest_date, record_id, order_id, amount, units
FROM feed_lines
WHERE reason IS NULL AND drop_date BETWEEN DATE '2025-12-16' AND DATE '2025-12-22'
