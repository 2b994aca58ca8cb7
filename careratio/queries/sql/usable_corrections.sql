-- Each usable correction once, typed, with its place among those of its key; 1 wins.
SELECT DISTINCT correction_id, issued_at, received_at, change_type,
  dense_rank() OVER (PARTITION BY id, text_measure_name ORDER BY issued_at DESC, correction_id DESC)
    AS place,
  tidy_name AS facility_name, id AS facility_id,
  text_state AS state, text_measure_name AS measure_name,
  number_number_of_discharges AS number_of_discharges, ratio AS excess_readmission_ratio,
  number_predicted_readmission_rate AS predicted_readmission_rate,
  number_expected_readmission_rate AS expected_readmission_rate,
  number_number_of_readmissions AS number_of_readmissions,
  date_start AS start_date, date_end AS end_date, condition_name,
  (decimal_excess_readmission_ratio * 1_000_000_000_000)::HUGEINT AS ratio_units
FROM correction_cells
LEFT JOIN measure_codes ON text_measure_name = measure_codes.measure_name
WHERE issued_at IS NOT NULL AND id IS NOT NULL AND text_measure_name IS NOT NULL
  AND change_type IN ('upsert', 'delete')
