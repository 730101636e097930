-- The freshly stored summary, by day then status (NULL last).
SELECT CAST(created_at AS DATE) AS day, status, CAST(count(*) AS BIGINT) AS orders_count
FROM shop_orders GROUP BY day, status ORDER BY day, status NULLS LAST
