SELECT fact.facility_id, fact.state, fact.condition_name, fact.measure_name, fact.risk_tier,
  fact.penalty_flag, fact.excess_ratio, fact.predicted_rate, fact.expected_rate,
  fact.deviation_from_national, fact.state_avg_ratio, fact.hospital_rank_in_state, fact.penalty_usd,
  kpi.readmission_rate, kpi.risk_score, kpi.improvement_rate, advice.recommended_action
FROM fact_rows AS fact
LEFT JOIN kpi_rows AS kpi USING (facility_id, measure_name)
LEFT JOIN advised_rows AS advice USING (facility_id, measure_name)
