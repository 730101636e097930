-- Orders where any one search column contains the pattern, case-insensitively.
SELECT id, customer_name, customer_phone, customer_email, services, message, status, created_at
FROM shop_orders
WHERE customer_name ILIKE '%{q}%' ESCAPE '\' OR customer_phone ILIKE '%{q}%' ESCAPE '\'
   OR customer_email ILIKE '%{q}%' ESCAPE '\' OR services ILIKE '%{q}%' ESCAPE '\'
   OR message ILIKE '%{q}%' ESCAPE '\'
