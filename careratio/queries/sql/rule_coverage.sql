SELECT rule_no, action_text, count(ratio_units) AS decided_rows,
  count(DISTINCT facility_id) AS facility_count,
  count(*) FILTER (excess_readmission_ratio > 1.2) AS high_rows,
  coalesce(sum(penalty_cents), 0) / 1e2 AS total_penalty
FROM action_rules
LEFT JOIN advised_rows USING (rule_no)
GROUP BY rule_no, action_text
