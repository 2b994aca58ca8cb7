SELECT count(*) FILTER (number_facility_id IS NULL) AS bad_id_rows,
  count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id,
  if(bad_id_rows = 0, 'PASS', 'FAIL') AS status
FROM raw_cells
