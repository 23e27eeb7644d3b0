-- The orders that have both a buyer and a purchase date.
SELECT * FROM order_details WHERE customer_unique_id <> '' AND purchase_date IS NOT NULL
