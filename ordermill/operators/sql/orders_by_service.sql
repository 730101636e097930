-- Orders and open orders per service label of the ', '-joined lists.
WITH pieces AS (
  SELECT DISTINCT id, status, unnest(string_split(services, ', ')) AS service
  FROM shop_orders WHERE services IS NOT NULL
)
SELECT service, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status NOT IN ('DONE', 'CANCELED')) AS BIGINT) AS open_orders
FROM pieces WHERE service <> '' GROUP BY service
