SELECT *
FROM hospital_profile
WHERE facility_id IN (SELECT opened_id FROM distinct_requests)
QUALIFY 5 >= row_number() OVER (
  PARTITION BY facility_id
  ORDER BY measure_name, state, condition_name, risk_tier, penalty_flag, excess_ratio,
    predicted_rate, expected_rate, deviation_from_national, state_avg_ratio, hospital_rank_in_state,
    penalty_usd, readmission_rate, risk_score, improvement_rate, recommended_action
)
