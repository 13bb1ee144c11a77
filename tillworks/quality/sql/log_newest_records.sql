SELECT partition_key, CAST(row_number() OVER (PARTITION BY partition_key ORDER BY seq_no DESC) AS INTEGER) AS rank_no,
       seq_no, timezone('UTC', arrived_at) AS arrived_at, coalesce(TRY(decode(payload)), hex(payload)) AS payload_text
FROM record_log
QUALIFY rank_no <= 10
