SELECT DISTINCT body AS payload_text, record_type, record_id FROM log_records
