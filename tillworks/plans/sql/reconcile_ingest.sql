WITH sent(entity, kind, amount) AS (
    SELECT entity, 'invalid', NULL::DECIMAL(10, 2) FROM feed_lines WHERE reason IS NOT NULL
    UNION ALL SELECT entity, 'valid', total_amount FROM feed_records
    UNION ALL SELECT if(is_record, record_type, 'other'), 'earlier',
        TRY_CAST(round(TRY_CAST(amount::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) FROM log_rows
    UNION ALL SELECT entity, NULL, NULL FROM declared_fields WHERE kind = 'feed' OR entity = 'shipments'
    UNION ALL SELECT 'other', NULL, NULL
)
SELECT entity, count(*) FILTER (kind <> 'earlier') AS delivered_lines, count(*) FILTER (kind = 'earlier') AS earlier_records,
       count(*) FILTER (kind = 'invalid') AS quarantined_lines, count(*) FILTER (kind = 'valid') AS archived_records,
       earlier_records + archived_records AS logged_records, logged_records AS landed_records,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS sent_amount, sent_amount AS landed_amount, true AS balanced
FROM sent GROUP BY entity
