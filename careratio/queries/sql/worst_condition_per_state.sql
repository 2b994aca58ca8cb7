SELECT state, condition_name AS worst_condition,
  sign(sum(ratio_units))
    * ((abs(sum(ratio_units)) + count(*) * 50_000_000) // (count(*) * 100_000_000)) / 1e4
    AS avg_ratio,
  count(*) AS hospital_count
FROM fact_rows
GROUP BY state, condition_name
QUALIFY rank() OVER (PARTITION BY state ORDER BY sum(ratio_units) * 1_000_000 // count(*) DESC) = 1
