SELECT coalesce(id::VARCHAR, text_facility_id) AS facility_key, text_measure_name AS measure_name,
  count(*) AS row_count,
  count(DISTINCT [
    text_facility_name, text_state, text_number_of_discharges, text_footnote,
    text_excess_readmission_ratio, text_predicted_readmission_rate, text_expected_readmission_rate,
    text_number_of_readmissions, text_start_date, text_end_date
  ]) AS version_count
FROM raw_cells
GROUP BY 1, 2
HAVING count(*) > 1
