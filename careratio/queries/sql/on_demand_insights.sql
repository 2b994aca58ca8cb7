WITH answers AS (
  SELECT request_id, error_message, insight, recommendation
  FROM parsed_replies
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reply_id DESC) = 1
)
SELECT request_id, facility_id, condition_name, risk_score,
  coalesce(insight, 'Error: ' || coalesce(error_message, 'no reply')) AS ai_insight,
  coalesce(recommendation, recommended_action) AS ai_recommendation
FROM opened_rows
LEFT JOIN answers USING (request_id)
WHERE condition_name = insight_condition
