SELECT facility_id, facility_name, state
FROM clean_readmissions
WHERE facility_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY facility_id
  ORDER BY (facility_name IS NULL)::INT + (state IS NULL)::INT, facility_name NULLS FIRST, state
)
