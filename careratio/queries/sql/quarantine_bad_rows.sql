WITH judged AS (
  SELECT facility_name, facility_id, state, measure_name, number_of_discharges, footnote,
    excess_readmission_ratio, predicted_readmission_rate, expected_readmission_rate,
    number_of_readmissions, start_date, end_date,
    concat_ws(',',
      if(count(*) OVER same_key > 1, 'duplicate_key', NULL),
      if(text_state IN (SELECT state FROM state_codes), NULL, 'invalid_state'),
      if(ratio < 0 OR ratio > 5, 'ratio_out_of_range', NULL),
      if(text_measure_name IN (SELECT measure_name FROM measure_codes), NULL, 'unexpected_measure'),
      if(number_facility_id IS NULL, 'bad_facility_id', NULL),
      if(number_number_of_discharges < 0, 'negative_discharges', NULL)
    ) AS reasons
  FROM raw_cells
  WINDOW same_key AS (PARTITION BY coalesce(id::VARCHAR, text_facility_id), text_measure_name)
)
SELECT * FROM judged WHERE reasons <> ''
