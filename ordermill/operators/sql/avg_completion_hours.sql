-- Mean hours from creation to last update over finished orders (exact sum first).
SELECT CAST(sum(epoch_us(updated_at) - epoch_us(created_at)) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) / 3600000000.0 AS avg_completion_hours
FROM shop_orders WHERE status = 'DONE' AND updated_at IS NOT NULL
