WITH gaps AS (
  SELECT text_measure_name AS measure_name,
    CASE WHEN number_expected_readmission_rate > 0
      THEN abs(ratio - number_predicted_readmission_rate / number_expected_readmission_rate)
    END AS gap
  FROM raw_cells
)
SELECT measure_name, count(gap) AS compared_rows,
  count(*) FILTER (gap > 0.001) AS inconsistent_rows, max(gap) AS largest_gap,
  if(inconsistent_rows = 0, 'PASS', 'FAIL') AS status
FROM gaps
GROUP BY measure_name
