SELECT customer_id, customer_name, email, address, signup_date FROM exported_customers
