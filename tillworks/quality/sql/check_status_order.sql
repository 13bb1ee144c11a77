WITH compared AS (
    SELECT order_status_id, order_id, order_status, status_date,
           lag(order_status) OVER steps AS previous_status, lag(status_date) OVER steps AS previous_date
    FROM current_steps
    WHERE order_id IS NOT NULL AND status_date IS NOT NULL AND order_status IN ('Pending', 'Shipped', 'Delivered')
    WINDOW steps AS (PARTITION BY order_id
                     ORDER BY list_position(['Pending', 'Shipped', 'Delivered'], order_status), status_date, seq_no)
)
SELECT *, CASE WHEN order_status = previous_status THEN 'repeated_status'
               WHEN status_date < previous_date THEN 'date_goes_back' END AS problem
FROM compared
WHERE problem IS NOT NULL
