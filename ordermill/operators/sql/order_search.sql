-- Status {status} and text search, sorted by status descending (NULLs first), ties by id.
WITH kept AS (
  SELECT id, customer_name, customer_phone, customer_email, services, message, status, created_at
  FROM shop_orders
  WHERE status = '{status}'
    AND (customer_name ILIKE '%{q}%' ESCAPE '\' OR customer_phone ILIKE '%{q}%' ESCAPE '\'
      OR customer_email ILIKE '%{q}%' ESCAPE '\' OR services ILIKE '%{q}%' ESCAPE '\'
      OR message ILIKE '%{q}%' ESCAPE '\')
)
SELECT *, row_number() OVER (ORDER BY status DESC NULLS FIRST, id) AS pos FROM kept ORDER BY pos
