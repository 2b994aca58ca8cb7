WITH feed AS (SELECT DISTINCT *, change_type = 'upsert' AS is_upsert FROM correction_cells)
SELECT timezone('UTC', coalesce(issued_at, received_at))::DATE AS issue_day,
  count(*) AS corrections,
  count(*) FILTER (received_at > issued_at + INTERVAL 24 HOUR) AS late_rows,
  count(*) FILTER (number_facility_id IS NULL) AS bad_id_rows,
  count(*) FILTER (condition_name IS NULL) AS unexpected_measure_rows,
  count(*) FILTER (is_upsert AND census_region IS NULL) AS invalid_state_rows,
  count(*) FILTER (is_upsert AND (ratio < 0 OR ratio > 5)) AS out_of_range_rows,
  count(*) FILTER (is_upsert AND number_number_of_discharges < 0) AS negative_discharge_rows,
  count(*) FILTER (is_upsert AND ratio IS NULL) AS unscored_rows
FROM feed
LEFT JOIN measure_codes ON text_measure_name = measure_codes.measure_name
LEFT JOIN state_codes ON text_state = state_codes.state
GROUP BY issue_day
