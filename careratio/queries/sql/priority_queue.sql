SELECT facility_id, state, condition_name, risk_tier, risk_score, penalty_usd, recommended_action
FROM advised_rows
ORDER BY priority_level, risk_score DESC, facility_id, measure_name, excess_readmission_ratio, state
LIMIT 20
