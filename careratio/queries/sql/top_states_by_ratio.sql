WITH totals AS (
  SELECT text_state AS state, count(ratio) * 100_000_000 AS size,
    (sum(decimal_excess_readmission_ratio) * 1_000_000_000_000)::HUGEINT AS total
  FROM raw_cells
  WHERE text_state IS NOT NULL
  GROUP BY 1
)
SELECT state,
  sign(total) * ((2 * abs(total) + size) // (2 * size)
    - (2 * abs(total) % (4 * size) = size)::INT) / 1e4 AS avg_ratio
FROM totals
ORDER BY avg_ratio DESC, state
LIMIT 10
