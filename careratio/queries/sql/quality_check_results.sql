SELECT 'missing_values' AS check_name, min(status) AS status, sum(issues)::BIGINT AS issues
FROM check_missing_values
UNION ALL SELECT 'duplicate_keys', if(duplicate_rows > 0, 'FAIL', 'PASS'), duplicate_rows
FROM quality_report
UNION ALL SELECT 'state_codes', if(invalid_state_rows > 0, 'FAIL', 'PASS'), invalid_state_rows
FROM quality_report
UNION ALL SELECT 'ratio_range', status, out_of_range_rows FROM check_ratio_range
UNION ALL SELECT 'measure_codes', min(status), sum(issues)::BIGINT FROM check_measure_codes
UNION ALL SELECT 'facility_ids', status, bad_id_rows FROM check_facility_ids
UNION ALL SELECT 'discharges', status, negative_rows FROM check_discharges
