SELECT * FROM logged_order_facts
