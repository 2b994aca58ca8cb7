WITH found AS (
  SELECT text_measure_name AS measure_name, count(*) AS size FROM raw_cells GROUP BY 1
),
compared AS (
  SELECT measure_name, coalesce(size, 0) AS row_count,
    CASE WHEN condition_name IS NULL THEN 'unexpected' WHEN size IS NULL THEN 'absent'
      ELSE 'expected' END AS finding
  FROM found
  FULL JOIN measure_codes USING (measure_name)
)
SELECT *, (finding = 'unexpected')::BIGINT AS issues,
  if(bool_and(finding = 'expected') OVER (), 'PASS', 'WARNING') AS status
FROM compared
