SELECT
  facility_name, facility_id, state, measure_name, number_of_discharges, excess_readmission_ratio,
  predicted_readmission_rate, expected_readmission_rate, number_of_readmissions,
  start_date, end_date, condition_name,
  risk_tier, deviation_from_national, penalty_flag, state_avg_ratio, hospital_rank_in_state,
  deviation_from_state_avg, estimated_penalty_cost
FROM fact_rows
