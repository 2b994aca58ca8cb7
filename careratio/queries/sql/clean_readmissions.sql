SELECT
  facility_name, facility_id, state, measure_name, number_of_discharges, excess_readmission_ratio,
  predicted_readmission_rate, expected_readmission_rate, number_of_readmissions,
  start_date, end_date, condition_name
FROM scored_releases
WHERE is_current
