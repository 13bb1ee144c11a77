SELECT * FROM landed_order_facts
