SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
       CASE WHEN is_record THEN record_type ELSE 'other' END AS entity,
       count(*) AS records_read, count(*) - count(reason) AS records_accepted, count(reason) AS records_faulty,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM log_rows
GROUP BY ALL
