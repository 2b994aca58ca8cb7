SELECT text_facility_name AS facility_name, text_state AS state, ratio AS excess_readmission_ratio
FROM raw_cells
WHERE ratio < 0 OR ratio > 5
