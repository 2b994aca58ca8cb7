SELECT state, count(*) AS high_risk_count,
  sign(sum(ratio_units))
    * ((abs(sum(ratio_units)) + count(*) * 50_000_000) // (count(*) * 100_000_000)) / 1e4
    AS avg_ratio,
  ((sum(penalty_cents) + 50) // 100)::DOUBLE AS total_penalty_exposure,
  rank() OVER (ORDER BY count(*) DESC) AS state_rank
FROM fact_rows
WHERE risk_tier = 'HIGH'
GROUP BY state
ORDER BY state_rank, state
LIMIT 15
