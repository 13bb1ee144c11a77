"""Dashboard metrics and reports on sales, customers, inventory, promotions and fulfilment."""
