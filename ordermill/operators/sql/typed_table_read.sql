-- The orders table as stored.
SELECT id, customer_id, customer_name, customer_phone, customer_email, services, message, status,
       priority, due_date, created_at, updated_at
FROM shop_orders
