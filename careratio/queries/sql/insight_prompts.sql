SELECT facility_id, measure_name,
  concat_ws(chr(10),
    '- Facility ID: ' || coalesce(facility_id::VARCHAR, 'N/A'),
    '- State: ' || coalesce(state, 'N/A'),
    '- Condition: ' || coalesce(condition_name, 'N/A'),
    '- Risk Tier: HIGH',
    '- Excess Readmission Ratio: ' || excess_ratio || ' (1.0 = national average)',
    '- Readmission Rate vs National Avg: ' || coalesce(readmission_rate::VARCHAR, 'N/A') || '%',
    printf('- Estimated Penalty Cost: $%,d', penalty_usd::BIGINT),
    '- Risk Score: ' || risk_score || '/100',
    '- Improvement Rate: ' || coalesce(improvement_rate::VARCHAR, 'N/A') || '%',
    '- Rank in State: #' || coalesce(hospital_rank_in_state::VARCHAR, 'N/A')
  ) AS facts,
  concat_ws(chr(10),
    'These are one hospital''s readmission figures for one condition.', '', facts, '',
    'Answer in two labelled lines and nothing else:',
    'Insight: a two-sentence insight into how it compares with the nation',
    'Recommendation: one concrete clinical step that its leaders should take'
  ) AS prompt
FROM kpi_rows
WHERE risk_tier = 'HIGH'
