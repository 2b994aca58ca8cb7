SELECT DISTINCT correction_id, change_type, facility_id, measure_name,
  CASE
    WHEN issued_at IS NULL THEN 'no issue time'
    WHEN id IS NULL THEN 'no facility id'
    WHEN text_measure_name IS NULL THEN 'no measure'
    ELSE 'unknown change type'
  END AS reason
FROM correction_cells
ANTI JOIN usable_corrections USING (correction_id)
