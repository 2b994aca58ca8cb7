SELECT measure_name, earlier.tier AS from_tier, later.tier AS to_tier, count(*) AS move_count,
  count(*) / sum(count(*)) OVER (PARTITION BY measure_name, earlier.tier) AS move_share
FROM yearly_ratios AS earlier
JOIN yearly_ratios AS later USING (facility_id, measure_name)
WHERE later.fiscal_year = earlier.fiscal_year + 1
  AND earlier.tier IS NOT NULL AND later.tier IS NOT NULL
GROUP BY 1, 2, 3
