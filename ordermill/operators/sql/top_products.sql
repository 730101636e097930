-- Total quantity and distinct orders per product name.
SELECT p.name AS product, CAST(sum(oi.quantity) AS BIGINT) AS total_qty,
       CAST(count(DISTINCT oi.order_id) AS BIGINT) AS orders_cnt
FROM order_items oi JOIN catalog p ON p.id = oi.product_id
GROUP BY p.name
ORDER BY total_qty DESC NULLS FIRST, product NULLS LAST
