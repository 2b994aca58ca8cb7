-- The KPI rows with the first rule that matches each.
WITH decided AS (
  SELECT *, (
    SELECT min(rule_no) FROM action_rules AS rule
    WHERE (rule.risk_tier IS NULL OR rule.risk_tier = kpi.risk_tier)
      AND (rule.condition_name IS NULL OR rule.condition_name = kpi.condition_name)
  ) AS rule_no
  FROM kpi_rows AS kpi
)
SELECT decided.*, action_text AS recommended_action,
  coalesce(list_position(['HIGH', 'MEDIUM', 'LOW'], decided.risk_tier), 4)::BIGINT AS priority_level
FROM decided
LEFT JOIN action_rules USING (rule_no)
