-- Per operator id: records, done and reworked ones, and minutes in valid intervals.
SELECT ol.operator_id, u.full_name, CAST(count(*) AS BIGINT) AS logs,
       CAST(count(*) FILTER (WHERE ol.status = 'DONE') AS BIGINT) AS done_logs,
       CAST(count(*) FILTER (WHERE ol.status = 'REWORK') AS BIGINT) AS rework_logs,
       CAST(coalesce(sum(epoch_us(ol.finished_at) - epoch_us(ol.started_at))
            FILTER (WHERE ol.finished_at > ol.started_at), 0) AS DOUBLE) / 60000000.0 AS worked_minutes
FROM operation_logs ol LEFT JOIN users u ON u.id = ol.operator_id
WHERE ol.operator_id IS NOT NULL
GROUP BY ol.operator_id, u.full_name
