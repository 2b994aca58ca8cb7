-- Every HIGH row with its place by risk and the commentary of its last recorded batch call.
WITH answers AS (
  SELECT id AS facility_id, condition_name, status AS outcome, insight, recommendation
  FROM parsed_replies
  WHERE request_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY id, condition_name ORDER BY reply_id DESC) = 1
)
SELECT *,
  row_number() OVER (
    ORDER BY risk_score DESC,
      facility_id, measure_name, excess_readmission_ratio, state, improvement_rate
  ) AS place,
  coalesce(outcome, 'failed') AS status,
  coalesce(insight, 'Error generating insight') AS ai_insight,
  coalesce(recommendation, recommended_action) AS ai_recommendation
FROM advised_rows
LEFT JOIN answers USING (facility_id, condition_name)
WHERE risk_tier = 'HIGH'
