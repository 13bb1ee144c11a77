WITH days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM all_orders
)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_id,
       calendar_date,
       CAST(weekofyear(calendar_date) AS INTEGER) AS week_no,
       CAST(month(calendar_date) AS INTEGER) AS month_no,
       CAST(quarter(calendar_date) AS INTEGER) AS quarter_no,
       CAST(year(calendar_date) AS INTEGER) AS year_no
FROM days
