SELECT facility_id, measure_name, state, risk_score, status, ai_insight, ai_recommendation
FROM commented_rows
