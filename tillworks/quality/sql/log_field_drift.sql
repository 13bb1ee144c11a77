WITH fields AS (
    SELECT record_type, declared, body, arrived_at, all_records, unnest(list_distinct(json_keys(body))) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY record_type) AS all_records FROM log_records)
)
SELECT record_type, field_name, bool_or(list_contains(declared, field_name)) AS is_declared, count(*) AS records,
       count(*) FILTER (json_type(body, '/' || field_name) = 'NULL') AS null_records,
       max(all_records) - count(*) AS absent_records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM fields
WHERE field_name <> 'record_type'
GROUP BY record_type, field_name
