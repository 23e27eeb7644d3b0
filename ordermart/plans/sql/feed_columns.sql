-- The columns of each feed in table order. A kind is int, dec, ts or the maximum length of a text.
SELECT feed, unnest(names) AS column_name, unnest(kinds) AS kind, generate_subscripts(names, 1) AS place
FROM (VALUES
    ('orders',
     ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
      'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'],
     ['50', '50', '30', 'ts', 'ts', 'ts', 'ts', 'ts']),
    ('order_items',
     ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'],
     ['50', 'int', '50', '50', 'ts', 'dec', 'dec']),
    ('order_payments',
     ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'],
     ['50', 'int', '30', 'int', 'dec']),
    ('customers',
     ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'],
     ['50', '50', '10', '100', '2']),
    ('sellers',
     ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state'],
     ['50', '10', '100', '2']),
    ('products',
     ['product_id', 'product_category_name', 'product_name_lenght', 'product_description_lenght',
      'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'],
     ['50', '100', 'int', 'int', 'int', 'dec', 'dec', 'dec', 'dec']),
    ('category_translation',
     ['product_category_name', 'product_category_name_english'],
     ['100', '100'])
) AS feeds(feed, names, kinds)
