SELECT state, count(DISTINCT facility_id) AS unique_hospitals, count(*) AS total_records,
  sign(sum(ratio_units))
    * ((abs(sum(ratio_units)) + count(*) * 50_000_000) // (count(*) * 100_000_000)) / 1e4
    AS avg_ratio,
  count(*) FILTER (excess_readmission_ratio > 1.2) AS high_risk_count,
  count(*) FILTER (excess_readmission_ratio > 1) - high_risk_count AS medium_risk_count,
  count(*) FILTER (excess_readmission_ratio > 0 AND excess_readmission_ratio <= 1)
    AS low_risk_count,
  count(*) FILTER (penalty_flag) AS hospitals_penalized,
  ((sum(penalty_cents) + 50) // 100)::DOUBLE AS total_penalty_usd,
  rank() OVER (ORDER BY sum(ratio_units) * 1_000_000 // count(*) DESC) AS state_rank
FROM fact_rows
GROUP BY state
