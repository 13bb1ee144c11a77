SELECT * FROM delivered_order_facts
