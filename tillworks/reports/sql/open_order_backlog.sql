WITH spans AS (
    SELECT order_date, min(greatest(status_date, order_date)) FILTER (
               status_date IS NOT NULL AND h.order_status IN ('Shipped', 'Delivered', 'Canceled')) AS closed_on
    FROM current_orders LEFT JOIN current_steps h USING (order_id)
    WHERE order_date IS NOT NULL GROUP BY order_id, order_date
), changes(calendar_date, opening, closing) AS (
    SELECT order_date, 1, 0 FROM spans UNION ALL SELECT closed_on, 0, 1 FROM spans WHERE closed_on IS NOT NULL
)
SELECT calendar_date, sum(opening)::BIGINT AS opened, sum(closing)::BIGINT AS closed,
       (sum(sum(opening - closing)) OVER (ORDER BY calendar_date))::BIGINT AS backlog
FROM changes
GROUP BY calendar_date
