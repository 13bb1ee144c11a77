SELECT seq_no, arrived_at, reason, record_type, coalesce(octet_length(payload), 0)::INTEGER AS payload_bytes
FROM log_rows
WHERE reason IS NOT NULL
