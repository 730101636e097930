-- The order list by customer name ascending (NULLs last), ties by id, with positions.
SELECT id, customer_name, customer_phone, customer_email, services, message, status, created_at,
       row_number() OVER (ORDER BY customer_name ASC NULLS LAST, id) AS pos
FROM shop_orders
ORDER BY pos
