WITH totals AS (
  SELECT text_measure_name AS measure_name, count(ratio) AS ratio_count,
    (sum(decimal_excess_readmission_ratio) * 1_000_000_000_000)::HUGEINT AS total,
    (median(decimal_excess_readmission_ratio) * 1_000_000_000_000)::HUGEINT AS middle,
    100_000_000 AS step, count(ratio) * step AS size
  FROM raw_cells
  WHERE text_measure_name IS NOT NULL
  GROUP BY 1
)
SELECT measure_name,
  sign(total) * ((2 * abs(total) + size) // (2 * size)
    - (2 * abs(total) % (4 * size) = size)::INT) / 1e4 AS avg_ratio,
  sign(middle) * ((2 * abs(middle) + step) // (2 * step)
    - (2 * abs(middle) % (4 * step) = step)::INT) / 1e4 AS median_ratio,
  ratio_count
FROM totals
