SELECT request_id, facility_id, measure_name,
  concat_ws(chr(10),
    '- Facility ID: ' || facility_id,
    '- State: ' || coalesce(state, 'N/A'),
    '- Condition: ' || condition_name,
    '- Risk Tier: ' || coalesce(risk_tier, 'N/A'),
    printf('- Excess Readmission Ratio: %.4f (1.0 = national average)', ratio_units / 1e12),
    '- Readmission Rate vs National Avg: '
      || coalesce(printf('%.2f', readmission_rate), 'N/A') || '%',
    printf('- Estimated Penalty Cost: $%,d', round_even(penalty_cost, 0)::BIGINT),
    printf('- Risk Score: %.1f/100', risk_score),
    '- Rank in State: #' || coalesce(hospital_rank_in_state::VARCHAR, 'N/A')
  ) AS facts
FROM opened_rows
WHERE condition_name = insight_condition
