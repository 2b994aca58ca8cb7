-- The current release's scored rows after all corrections.
SELECT *
FROM scored_releases
ANTI JOIN usable_corrections USING (facility_id, measure_name)
WHERE is_current
UNION ALL BY NAME
SELECT *
FROM usable_corrections
WHERE place = 1 AND change_type = 'upsert' AND excess_readmission_ratio IS NOT NULL
