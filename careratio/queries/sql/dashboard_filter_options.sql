WITH options AS (
  SELECT 'state' AS list_name, state AS option_value, 0 AS number FROM clean_readmissions
  UNION SELECT 'condition', condition_name, 0 FROM clean_readmissions
  UNION SELECT 'facility', facility_id::VARCHAR, facility_id FROM clean_readmissions
)
SELECT list_name, option_value,
  row_number() OVER (PARTITION BY list_name ORDER BY number, option_value) AS place
FROM options
WHERE option_value IS NOT NULL
