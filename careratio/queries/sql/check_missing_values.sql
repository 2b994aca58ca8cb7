WITH counts AS (
  SELECT column_name, nullif(row_count, 0) AS size, row_count - count(cell) AS missing_count,
    10_000 * missing_count AS share
  FROM raw_columns
  LEFT JOIN long_cells USING (column_name)
  GROUP BY column_name, row_count
)
SELECT column_name, missing_count,
  sign(share) * ((2 * abs(share) + size) // (2 * size)
    - (2 * abs(share) % (4 * size) = size)::INT) / 1e2 AS missing_pct,
  if(missing_pct > 5, 'FAIL', 'PASS') AS status,
  if(missing_pct > 5, missing_count, 0) AS issues
FROM counts
