SELECT
  CASE WHEN grouping(census_region) = 1 THEN 'nation' WHEN grouping(condition_name) = 1
    THEN 'region' ELSE 'condition' END AS level,
  census_region, condition_name,
  count(*) AS row_count, count(DISTINCT facility_id) AS facility_count,
  count(*) FILTER (risk_tier = 'HIGH') AS high_rows,
  avg(excess_readmission_ratio) AS avg_ratio, sum(penalty_cents) / 1e2 AS total_penalty
FROM fact_rows
LEFT JOIN state_codes USING (state)
GROUP BY ROLLUP (census_region, condition_name)
HAVING count(*) > 0
