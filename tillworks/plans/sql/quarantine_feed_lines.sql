SELECT line_id, entity, reason, line_text
FROM feed_lines
WHERE reason IS NOT NULL
