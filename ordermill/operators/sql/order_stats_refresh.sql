-- Orders per UTC creation day and exact status.
SELECT CAST(created_at AS DATE) AS day, status, CAST(count(*) AS BIGINT) AS orders_count
FROM shop_orders GROUP BY day, status
