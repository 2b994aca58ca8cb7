-- The scored rows of all releases, typed. Columns named *_units count trillionths.
SELECT fiscal_year, is_current, tidy_name AS facility_name, id AS facility_id,
  text_state AS state, text_measure_name AS measure_name,
  number_number_of_discharges AS number_of_discharges, ratio AS excess_readmission_ratio,
  number_predicted_readmission_rate AS predicted_readmission_rate,
  number_expected_readmission_rate AS expected_readmission_rate,
  number_number_of_readmissions AS number_of_readmissions,
  date_start AS start_date, date_end AS end_date, condition_name,
  (decimal_excess_readmission_ratio * 1_000_000_000_000)::HUGEINT AS ratio_units,
  (decimal_predicted_readmission_rate * 1_000_000_000_000)::HUGEINT AS predicted_units,
  (decimal_expected_readmission_rate * 1_000_000_000_000)::HUGEINT AS expected_units,
  round(decimal_excess_readmission_ratio, 4)::DOUBLE AS excess_ratio,
  round(decimal_predicted_readmission_rate, 2)::DOUBLE AS predicted_rate,
  round(decimal_expected_readmission_rate, 2)::DOUBLE AS expected_rate,
  CASE WHEN ratio > 1.2 THEN 'HIGH' WHEN ratio > 1 THEN 'MEDIUM' WHEN ratio > 0 THEN 'LOW' END
    AS risk_tier,
  ratio > 1 AS penalty_flag
FROM release_cells
LEFT JOIN measure_codes ON text_measure_name = measure_codes.measure_name
WHERE ratio IS NOT NULL
