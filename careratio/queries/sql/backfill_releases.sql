SELECT fiscal_year,
  facility_id, measure_name, state, excess_readmission_ratio, predicted_readmission_rate,
  expected_readmission_rate, number_of_discharges, number_of_readmissions,
  risk_tier, deviation_from_national, penalty_flag, state_avg_ratio, hospital_rank_in_state,
  deviation_from_state_avg, estimated_penalty_cost, condition_name, start_date, end_date
FROM featured_releases
WHERE NOT is_current
