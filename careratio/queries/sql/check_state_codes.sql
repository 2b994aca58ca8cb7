SELECT text_state AS state, count(*) AS row_count, state_codes.state IS NOT NULL AS is_valid,
  if(state_codes.state IS NULL, count(*), 0) AS issues
FROM raw_cells
LEFT JOIN state_codes ON text_state = state_codes.state
GROUP BY text_state, state_codes.state
