-- Order-form requests whose exact body appeared at a smaller seq.
WITH r AS (
  SELECT seq, received_at, body,
         min(seq) OVER (PARTITION BY body) AS first_seq,
         lag(seq) OVER (PARTITION BY body ORDER BY seq) AS prev_seq,
         lag(received_at) OVER (PARTITION BY body ORDER BY seq) AS prev_at
  FROM api_requests WHERE route = 'POST /send' AND body IS NOT NULL
)
SELECT seq, first_seq, prev_seq,
       CAST(trunc((epoch_us(received_at) - epoch_us(prev_at)) / 1000000) AS BIGINT) AS gap_seconds
FROM r WHERE prev_seq IS NOT NULL
