SELECT facility_id, state, condition_name, measure_name, risk_tier, penalty_flag,
  hospital_rank_in_state, excess_readmission_ratio, predicted_readmission_rate,
  expected_readmission_rate, deviation_from_national, state_avg_ratio, estimated_penalty_cost,
  readmission_rate, penalty_cost, risk_score, improvement_rate
FROM kpi_rows
