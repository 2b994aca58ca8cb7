-- The highest ratio of each facility, measure and fiscal year.
SELECT facility_id, measure_name, fiscal_year, max(excess_readmission_ratio) AS ratio,
  max(ratio_units) AS ratio_units, first(risk_tier ORDER BY excess_readmission_ratio DESC) AS tier
FROM scored_releases
WHERE facility_id IS NOT NULL AND measure_name IS NOT NULL
GROUP BY ALL
