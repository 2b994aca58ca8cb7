SELECT (SELECT count(*) FROM readmissions_raw) AS raw_rows, count(*) AS kept_rows,
  (SELECT count(*) FROM readmissions_raw) - count(*) AS dropped_rows,
  count(*) FILTER (risk_tier = 'LOW') AS low_rows,
  count(*) FILTER (risk_tier = 'MEDIUM') AS medium_rows,
  count(*) FILTER (risk_tier = 'HIGH') AS high_rows,
  count(*) FILTER (penalty_flag) AS flagged_rows,
  count(*) FILTER (NOT penalty_flag) AS unflagged_rows,
  coalesce(sum(penalty_cents), 0) / 1e2 AS total_penalty,
  avg(estimated_penalty_cost) FILTER (penalty_flag) AS avg_flagged_penalty,
  max(estimated_penalty_cost) AS max_penalty
FROM fact_rows
