SELECT facility_id, state, condition_name, risk_tier, recommended_action, excess_ratio,
  penalty_usd AS penalty_cost, risk_score, readmission_rate, improvement_rate,
  hospital_rank_in_state, ai_insight, ai_recommendation
FROM commented_rows
WHERE place <= 50
