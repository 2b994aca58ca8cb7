SELECT facility_id, state, condition_name, excess_ratio, penalty_usd, hospital_rank_in_state,
  risk_tier, deviation_from_national
FROM fact_rows
WHERE risk_tier = 'HIGH'
ORDER BY penalty_cents DESC, facility_id, measure_name, excess_readmission_ratio, state
LIMIT 10
