SELECT facility_id, state, condition_name, risk_tier,
  readmission_rate, penalty_cost, risk_score, improvement_rate, excess_ratio
FROM kpi_rows
ORDER BY risk_score DESC,
  facility_id, measure_name, excess_readmission_ratio, state, improvement_rate
LIMIT 10
