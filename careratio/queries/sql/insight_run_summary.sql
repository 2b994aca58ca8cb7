SELECT count(*) AS processed, count(*) FILTER (status <> 'failed') AS successful,
  count(*) FILTER (status = 'failed') AS errors, count(DISTINCT state) AS state_count,
  coalesce(string_agg(DISTINCT condition_name, '|' ORDER BY condition_name), '') AS conditions
FROM commented_rows
WHERE place <= 50
