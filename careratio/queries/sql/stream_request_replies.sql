SELECT asked.request_id,
  CASE WHEN reply_id IS NULL THEN 'unanswered' WHEN status = 'failed' THEN 'failed'
    ELSE 'answered' END AS outcome,
  reply_id, (epoch_us(replied_at) - epoch_us(requested_at)) / 1e6 AS wait_seconds
FROM dashboard_requests AS asked
LEFT JOIN parsed_replies AS reply ON asked.request_id = reply.request_id
  AND epoch_us(replied_at) - epoch_us(requested_at) BETWEEN 0 AND 300_000_000
WHERE insight_condition IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asked.request_id ORDER BY replied_at, reply_id) = 1
