SELECT line_id, entity AS record_type, record_id, order_id, amount, units, time_text
FROM feed_lines
WHERE reason IS NULL
