SELECT state, total_records AS total_hospitals, hospitals_penalized AS penalized_count,
  total_penalty_usd, avg_ratio, rank() OVER (ORDER BY total_penalty_usd DESC) AS penalty_rank
FROM state_scorecard
ORDER BY penalty_rank, state
LIMIT 20
