SELECT risk_tier, count(*) AS hospital_count,
  ((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 1e1 AS pct_of_total,
  sign(sum(ratio_units))
    * ((abs(sum(ratio_units)) + count(*) * 50_000_000) // (count(*) * 100_000_000)) / 1e4
    AS avg_ratio,
  ((sum(penalty_cents) + 50) // 100)::DOUBLE AS total_penalty_usd
FROM fact_rows
WHERE risk_tier IS NOT NULL
GROUP BY risk_tier
