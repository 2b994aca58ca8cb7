SELECT request_id, facility_id, condition_name, risk_tier,
  printf('%.1f/100', risk_score) AS score_text,
  printf('$%,d', round_even(penalty_cost, 0)::BIGINT) AS penalty_text,
  printf('%.1f%%', readmission_rate) AS rate_text,
  '#' || hospital_rank_in_state AS rank_text, recommended_action
FROM opened_rows
