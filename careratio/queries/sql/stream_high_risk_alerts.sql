WITH peaks AS (
  SELECT facility_id, measure_name, max(excess_readmission_ratio) AS release_ratio
  FROM clean_readmissions
  GROUP BY ALL
)
SELECT facility_id, measure_name, correction_id, timezone('UTC', received_at) AS received_at,
  excess_readmission_ratio AS new_ratio, release_ratio, (
    SELECT arg_min(action_text, rule_no) FROM action_rules AS rule
    WHERE coalesce(rule.risk_tier, 'HIGH') = 'HIGH'
      AND (rule.condition_name IS NULL OR rule.condition_name = correction.condition_name)
  ) AS recommended_action
FROM usable_corrections AS correction
LEFT JOIN peaks USING (facility_id, measure_name)
WHERE change_type = 'upsert' AND new_ratio > 1.2 AND coalesce(release_ratio, 0) <= 1.2
QUALIFY row_number() OVER (PARTITION BY facility_id, measure_name ORDER BY correction_id) = 1
