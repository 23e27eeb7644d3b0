SELECT order_id, order_status, state AS customer_state, city AS customer_city, purchase_date,
       total_payment, total_item_value
FROM order_details
