SELECT facility_id, count(*) AS scored_rows, count(*) FILTER (penalty_flag) AS penalized_rows,
  count(*) FILTER (risk_tier = 'HIGH') AS high_rows, sum(penalty_cents) / 1e2 AS total_penalty,
  max(excess_readmission_ratio) AS worst_ratio,
  first(measure_name ORDER BY excess_readmission_ratio DESC, measure_name) AS worst_measure,
  sum(excess_readmission_ratio * number_of_discharges) FILTER (number_of_discharges > 0)
    / sum(number_of_discharges) FILTER (number_of_discharges > 0) AS weighted_ratio,
  rank() OVER (ORDER BY sum(penalty_cents) DESC) AS exposure_rank
FROM fact_rows
WHERE facility_id IS NOT NULL
GROUP BY facility_id
