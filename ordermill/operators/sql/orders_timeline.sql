-- Orders of the search result per UTC creation day.
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders_count
FROM shop_orders
WHERE status = '{status}'
  AND (customer_name ILIKE '%{q}%' ESCAPE '\' OR customer_phone ILIKE '%{q}%' ESCAPE '\'
    OR customer_email ILIKE '%{q}%' ESCAPE '\' OR services ILIKE '%{q}%' ESCAPE '\'
    OR message ILIKE '%{q}%' ESCAPE '\')
GROUP BY day ORDER BY day
