WITH cards AS (
  SELECT state_choice, condition_choice, tier_choice, sum(penalty_cents) AS cents,
    avg(risk_score) AS avg_risk_score, avg(readmission_rate) AS avg_readmission_rate,
    count(DISTINCT facility_id) AS hospitals
  FROM selected_rows
  GROUP BY ALL
)
SELECT request_id, coalesce(cents, 0) / 1e2 AS total_penalty, avg_risk_score, avg_readmission_rate,
  coalesce(hospitals, 0) AS hospital_count
FROM distinct_requests
LEFT JOIN cards USING (state_choice, condition_choice, tier_choice)
