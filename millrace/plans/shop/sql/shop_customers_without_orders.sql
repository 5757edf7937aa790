SELECT customer_id, first_name, last_name FROM shop_customers ANTI JOIN shop_transactions USING (customer_id)
