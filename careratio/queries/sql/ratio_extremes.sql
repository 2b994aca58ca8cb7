SELECT side,
  row_number() OVER (
    PARTITION BY side ORDER BY direction * ratio, text_facility_name, text_state, text_measure_name
  ) AS place,
  text_facility_name AS facility_name, text_state AS state, text_measure_name AS measure_name,
  ratio AS excess_readmission_ratio
FROM raw_cells, (VALUES ('worst', -1), ('best', 1)) AS sides (side, direction)
WHERE ratio IS NOT NULL
QUALIFY place <= 10
