SELECT condition_name, count(*) AS total_hospitals,
  sign(sum(ratio_units))
    * ((abs(sum(ratio_units)) + count(*) * 50_000_000) // (count(*) * 100_000_000)) / 1e4
    AS national_avg_ratio,
  min(excess_ratio) AS best_ratio, max(excess_ratio) AS worst_ratio,
  count(*) FILTER (penalty_flag) AS hospitals_penalized,
  ((2000 * hospitals_penalized + count(*)) // (2 * count(*))) / 1e1 AS pct_penalized,
  ((sum(penalty_cents) + 50) // 100)::DOUBLE AS total_penalty_usd
FROM fact_rows
GROUP BY condition_name
