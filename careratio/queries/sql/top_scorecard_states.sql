SELECT * FROM state_scorecard ORDER BY state_rank, state LIMIT 15
