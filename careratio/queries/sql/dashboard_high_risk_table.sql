SELECT state_choice, condition_choice, tier_choice,
  row_number() OVER (
    PARTITION BY state_choice, condition_choice, tier_choice
    ORDER BY risk_score DESC, facility_id, measure_name, excess_readmission_ratio, state
  ) AS place,
  facility_id, state, condition_name, risk_tier,
  risk_score, penalty_cost, readmission_rate, recommended_action
FROM selected_rows
WHERE risk_tier = 'HIGH'
QUALIFY place <= 20
