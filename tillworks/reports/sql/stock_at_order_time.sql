SELECT order_detail_id, l.product_id, quantity, stock_level, last_updated AS read_at, quantity > stock_level AS oversold
FROM current_lines l
ASOF LEFT JOIN stock_timeline r ON r.product_id = l.product_id AND timezone('UTC', l.arrived_at) >= last_updated
