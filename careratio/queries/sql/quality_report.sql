WITH counts AS (
  SELECT (SELECT count(*) FROM readmissions_raw) AS total_rows,
    (SELECT sum(issues)::BIGINT FROM check_missing_values) AS missing_cells,
    (SELECT coalesce(sum(row_count), 0)::BIGINT FROM check_duplicate_keys) AS duplicate_rows,
    (SELECT coalesce(sum(issues), 0)::BIGINT FROM check_state_codes) AS invalid_state_rows,
    (SELECT out_of_range_rows FROM check_ratio_range) AS out_of_range_rows,
    (SELECT sum(issues)::BIGINT FROM check_measure_codes) AS unexpected_measures,
    (SELECT bad_id_rows FROM check_facility_ids) AS bad_id_rows,
    (SELECT negative_rows FROM check_discharges) AS negative_discharge_rows,
    (SELECT parsed_rows FROM check_ratio_range) AS scored_rows
)
SELECT * EXCLUDE (scored_rows),
  missing_cells + duplicate_rows + invalid_state_rows + out_of_range_rows + unexpected_measures
    + bad_id_rows + negative_discharge_rows AS total_issues,
  scored_rows, total_rows - scored_rows AS unscored_rows,
  if(total_issues < 100, 'CLEAN ENOUGH TO PROCEED', 'NEEDS CLEANING') AS verdict
FROM counts
