WITH daily AS (
    SELECT customer_id, customer_name, email, address, signup_date, drop_date
    FROM exported_customers JOIN csv_lines USING (line_id)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, drop_date ORDER BY line_id DESC) = 1
), changes AS (
    SELECT *, to_json([customer_name, email, address, signup_date::VARCHAR])::VARCHAR AS details FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY drop_date)
)
SELECT customer_id, (row_number() OVER days)::INTEGER AS version_no, customer_name, email, address, signup_date,
       drop_date AS valid_from, lead(drop_date) OVER days AS valid_to
FROM changes
WINDOW days AS (PARTITION BY customer_id ORDER BY drop_date)
