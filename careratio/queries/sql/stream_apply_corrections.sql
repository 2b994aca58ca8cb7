WITH winners AS (
  SELECT *, if(change_type = 'upsert', excess_readmission_ratio, NULL) AS ratio
  FROM usable_corrections
  WHERE place = 1
)
SELECT facility_id, measure_name, correction_id, timezone('UTC', issued_at) AS issued_at,
  change_type, if(change_type = 'upsert', state, NULL) AS state, ratio AS excess_readmission_ratio,
  CASE WHEN ratio > 1.2 THEN 'HIGH' WHEN ratio > 1 THEN 'MEDIUM' WHEN ratio > 0 THEN 'LOW' END
    AS risk_tier
FROM winners
