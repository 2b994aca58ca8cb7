SELECT place, facility_id, printf('%.1f/100', risk_score) AS score_text,
  printf('$%,d', penalty_usd::BIGINT) AS penalty_text, excess_ratio::VARCHAR AS ratio_text,
  ai_insight, ai_recommendation,
  concat_ws(chr(10),
    'Card ' || place,
    'Facility: ' || coalesce(facility_id::VARCHAR, 'N/A'),
    'State: ' || coalesce(state, 'N/A'),
    'Condition: ' || coalesce(condition_name, 'N/A'),
    'Risk score: ' || score_text,
    'Penalty: ' || penalty_text,
    'Excess ratio: ' || ratio_text,
    'Insight: ' || ai_insight,
    'Recommendation: ' || coalesce(ai_recommendation, 'N/A'),
    ''
  ) AS card
FROM commented_rows
WHERE place <= 3
