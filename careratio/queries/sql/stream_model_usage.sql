SELECT date_trunc('minute', timezone('UTC', replied_at)) AS minute_start, count(*) AS calls,
  count(*) FILTER (status = 'failed') AS failed_calls,
  count(*) FILTER (status = 'unlabelled') AS unlabelled_calls, count(*) > 30 AS over_limit
FROM parsed_replies
GROUP BY minute_start
