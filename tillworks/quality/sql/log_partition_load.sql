SELECT partition_key, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS payload_bytes,
       max(minute_records) AS peak_records_per_minute, CAST(max(minute_bytes) AS BIGINT) AS peak_bytes_per_minute,
       CAST(max(bytes) AS INTEGER) AS largest_payload_bytes
FROM (
    SELECT partition_key, coalesce(octet_length(payload), 0) AS bytes,
           count(*) OVER same_minute AS minute_records, sum(bytes) OVER same_minute AS minute_bytes
    FROM record_log
    WINDOW same_minute AS (PARTITION BY partition_key, date_trunc('minute', timezone('UTC', arrived_at)))
)
GROUP BY 1
