SELECT count(cases) AS parsed_rows, count(*) FILTER (cases < 0) AS negative_rows,
  min(cases) AS min_discharges, max(cases) AS max_discharges, avg(cases) AS avg_discharges,
  if(negative_rows = 0, 'PASS', 'FAIL') AS status
FROM (SELECT number_number_of_discharges AS cases FROM raw_cells)
