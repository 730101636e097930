-- Orders in the requested dashboard status ({status} is one of the four).
SELECT id, customer_name, customer_phone, customer_email, services, message, status, created_at
FROM shop_orders WHERE status = '{status}'
