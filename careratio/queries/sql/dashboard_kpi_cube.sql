SELECT coalesce(state, 'All States') AS state_choice,
  coalesce(condition_name, 'All Conditions') AS condition_choice,
  coalesce(risk_tier, 'All Tiers') AS tier_choice,
  count(*) AS row_count, count(DISTINCT facility_id) AS hospital_count,
  sum(penalty_cents) / 1e2 AS total_penalty,
  avg(risk_score) AS avg_risk_score, avg(readmission_rate) AS avg_readmission_rate
FROM kpi_rows
GROUP BY CUBE (state, condition_name, risk_tier)
HAVING count(*) > 0
  AND (grouping(state) = 1 OR state <> 'All States')
  AND (grouping(condition_name) = 1 OR condition_name <> 'All Conditions')
  AND (grouping(risk_tier) = 1 OR risk_tier IS NOT NULL)
