SELECT count(ratio) AS parsed_rows,
  count(*) FILTER (ratio < 0) AS below_rows, count(*) FILTER (ratio > 5) AS above_rows,
  below_rows + above_rows AS out_of_range_rows, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
  if(out_of_range_rows = 0, 'PASS', 'FAIL') AS status
FROM raw_cells
