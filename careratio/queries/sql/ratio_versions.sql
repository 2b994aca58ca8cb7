WITH steps AS (
  SELECT facility_id, measure_name, correction_id, issued_at,
    if(change_type = 'upsert', excess_readmission_ratio, NULL) AS ratio
  FROM usable_corrections
  QUALIFY place = min(place) OVER (PARTITION BY facility_id, measure_name, issued_at)
),
starts AS (
  SELECT *
  FROM steps
  WINDOW series AS (PARTITION BY facility_id, measure_name ORDER BY issued_at)
  QUALIFY row_number() OVER series = 1 OR ratio IS DISTINCT FROM lag(ratio) OVER series
)
SELECT facility_id, measure_name, row_number() OVER versions AS version_no, correction_id,
  ratio AS excess_readmission_ratio,
  timezone('UTC', issued_at) AS valid_from,
  timezone('UTC', lead(issued_at) OVER versions) AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY facility_id, measure_name ORDER BY issued_at)
