-- The current release with its indicators, rounded with halves away from zero.
WITH compared AS (
  SELECT *,
    nullif(abs(sum(ratio_units) OVER nation), 0) AS base,
    10_000 * ratio_units * count(*) OVER nation * sign(sum(ratio_units) OVER nation) AS rate,
    least(greatest(ratio_units - 400_000_000_000, 0), 1_200_000_000_000) AS score,
    10_000 * (predicted_units - expected_units) AS change
  FROM fact_rows
  WINDOW nation AS (PARTITION BY condition_name)
)
SELECT *,
  CASE WHEN condition_name IS NOT NULL
    THEN sign(rate) * ((2 * abs(rate) + base) // (2 * base)) / 1e2 END AS readmission_rate,
  estimated_penalty_cost AS penalty_cost,
  ((score + 600_000_000) // 1_200_000_000) / 1e1 AS risk_score,
  CASE WHEN expected_units > 0
    THEN sign(change) * ((2 * abs(change) + expected_units) // (2 * expected_units)) / 1e2
  END AS improvement_rate
FROM compared
