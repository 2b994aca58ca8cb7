WITH totals AS (
  SELECT state_choice, condition_choice, tier_choice, condition_name,
    sum(ratio_units) AS total, count(*) * 100_000_000 AS size,
    sum(penalty_cents) / 1e2 AS total_penalty, count(DISTINCT facility_id) AS hospital_count
  FROM selected_rows
  WHERE condition_name IS NOT NULL
  GROUP BY ALL
)
SELECT state_choice, condition_choice, tier_choice, condition_name,
  sign(total) * ((2 * abs(total) + size) // (2 * size)
    - (2 * abs(total) % (4 * size) = size)::INT) / 1e4 AS avg_ratio,
  total_penalty, hospital_count
FROM totals
