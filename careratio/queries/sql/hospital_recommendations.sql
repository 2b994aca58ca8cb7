SELECT facility_id, state, condition_name, measure_name, risk_tier, penalty_flag,
  readmission_rate, penalty_cost, risk_score, improvement_rate, excess_readmission_ratio,
  hospital_rank_in_state, recommended_action, priority_level
FROM advised_rows
